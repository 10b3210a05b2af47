"""Apply correction and void requests to sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnolake.functions.numbers import finite_or_null
from somnolake.schema import SESSION_KEY
from somnolake.transforms.quality import DURATION_RANGE_MINUTES
from somnolake.transforms.silver import SESSION_COLUMNS, is_valid_session

AMENDABLE_COLUMNS = ("ahi", "duration_minutes")
AMENDMENT_SCHEMA = "struct<voided: boolean, new_ahi: double, new_duration_minutes: int>"


def consolidate_requests(requests: DataFrame) -> DataFrame:
    """Merge the requests per session. Any void takes precedence; otherwise each field gets its latest valid value."""
    is_correction = F.col("amendment_type") == "correct"
    sort_key = F.struct("requested_at_utc", "amendment_id")
    validity_checks = {
        "new_ahi": finite_or_null("new_ahi") >= 0,
        "new_duration_minutes": F.col("new_duration_minutes").between(
            *DURATION_RANGE_MINUTES
        ),
    }
    return requests.groupBy(*SESSION_KEY).agg(
        F.bool_or(F.col("amendment_type") == "void").alias("voided"),
        *(
            F.max_by(name, F.when(is_correction & is_valid, sort_key)).alias(name)
            for name, is_valid in validity_checks.items()
        ),
        F.count_if(is_correction).alias("correction_count"),
        F.max(sort_key)["amendment_id"].alias("latest_amendment_id"),
    )


def get_session_amendments(requests: DataFrame) -> DataFrame:
    """Return the key and ``amendment`` struct of each session that the requests void or correct."""
    effective_df = consolidate_requests(requests).filter(
        "voided OR new_ahi IS NOT NULL OR new_duration_minutes IS NOT NULL"
    )
    return effective_df.select(
        *SESSION_KEY,
        F.struct("voided", "new_ahi", "new_duration_minutes").alias("amendment"),
    )


def get_published_sessions(deduped_uploads: DataFrame) -> DataFrame:
    """Build silver sessions from deduplicated uploads: drop invalid or voided ones and apply each ``amendment``."""
    valid_df = deduped_uploads.filter(
        is_valid_session() & ~F.col("amendment.voided").eqNullSafe(True)
    )
    corrected_df = valid_df.withColumns(
        {name: F.coalesce(f"amendment.new_{name}", name) for name in AMENDABLE_COLUMNS}
    )
    return corrected_df.selectExpr(*SESSION_COLUMNS)


def get_hidden_uploads(deduped_uploads: DataFrame) -> DataFrame:
    """Return the deduplicated uploads that are invalid or amended, and so not in silver in their original form."""
    return deduped_uploads.filter(
        ~is_valid_session() | F.col("amendment").isNotNull()
    ).selectExpr(*SESSION_COLUMNS)
