"""Convert nightly results to FHIR R4 resources."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The code systems that FHIR prescribes for units and for observation categories.
UCUM_SYSTEM = "http://unitsofmeasure.org"
OBSERVATION_CATEGORY_SYSTEM = (
    "http://terminology.hl7.org/CodeSystem/observation-category"
)

LOCAL_CODE_SYSTEM = "urn:somnolake:observation"
PATIENT_KEY_SYSTEM = "urn:somnolake:patient-key"

# Maximum possible usage for one patient in one night, including the extra hour when DST ends.
MAX_NIGHT_MINUTES = 25 * 60


class Measure(NamedTuple):
    """Mapping from a patient-night column to its observation code and UCUM unit."""

    column: str
    code: str
    display: str
    unit: str
    unit_code: str
    system: str = LOCAL_CODE_SYSTEM


NIGHTLY_MEASURES = (
    Measure(
        "ahi",
        "nightly-ahi",
        "Apnea-hypopnea index during therapy",
        "events per hour",
        "/h",
    ),
    Measure(
        "total_minutes",
        "nightly-usage",
        "Duration of therapy device use",
        "minutes",
        "min",
    ),
)


def build_observations(
    nights: DataFrame, measures: Sequence[Measure] = NIGHTLY_MEASURES
) -> DataFrame:
    """Build one Observation per patient night and non-null measure, with columns in FHIR element order.

    The id depends only on patient, night and code, so exporting a restated night updates the receiver's
    resource. Nights with an impossible duration, e.g. from a placeholder id, are marked ``preliminary``. Pass
    custom ``measures`` to use the receiver's own codes.
    """
    status = F.when(
        F.col("total_minutes") > MAX_NIGHT_MINUTES, "preliminary"
    ).otherwise("final")
    night = F.col("therapy_night").cast("string")
    return (
        nights.select("*", F.inline(F.array(*map(_build_measure_result, measures))))
        .filter(F.col("valueQuantity.value").isNotNull())
        .select(
            F.lit("Observation").alias("resourceType"),
            F.sha2(
                F.concat_ws("/", "patient_key", night, F.col("code.coding")[0]["code"]),
                256,
            ).alias("id"),
            status.alias("status"),
            F.array(
                _build_codeable_concept(
                    OBSERVATION_CATEGORY_SYSTEM, "therapy", "Therapy"
                )
            ).alias("category"),
            "code",
            _build_element(reference=F.concat(F.lit("Patient/"), "patient_key")).alias(
                "subject"
            ),
            night.alias("effectiveDateTime"),
            "valueQuantity",
        )
    )


def build_patients(written_observations: DataFrame) -> DataFrame:
    """Build the Patient resources referenced by the observations. Each contains only the pseudonym."""
    patient_keys = written_observations.select(subject_key().alias("id")).distinct()
    return patient_keys.select(
        F.lit("Patient").alias("resourceType"),
        "id",
        F.array(_build_element(system=PATIENT_KEY_SYSTEM, value=F.col("id"))).alias(
            "identifier"
        ),
    )


def subject_key() -> Column:
    """Extract the patient pseudonym from an observation's subject reference."""
    return F.substring_index("subject.reference", "/", -1)


def _build_element(**fields: Column | str) -> Column:
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def _build_codeable_concept(system: str, code: str, display: str) -> Column:
    return _build_element(
        coding=F.array(_build_element(system=system, code=code, display=display))
    )


def _build_measure_result(measure: Measure) -> Column:
    value = F.round(F.col(measure.column).cast("double"), 2)
    return _build_element(
        code=_build_codeable_concept(measure.system, measure.code, measure.display),
        valueQuantity=_build_element(
            value=value, unit=measure.unit, system=UCUM_SYSTEM, code=measure.unit_code
        ),
    )
