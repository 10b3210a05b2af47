"""Notice templates and key phrases for common licences."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A licence notice and its label.

    Templates in the same ``family`` differ by a word or two, so their overlapping matches are ranked together.
    """

    label: str
    family: str
    text: str


# Phrases that assign a label whenever their words appear consecutively.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Creative Commons licence codes, mapped to the conditions that follow "Attribution" in the full name.
_CREATIVE_COMMONS = {
    "by": "",
    "by-sa": "ShareAlike",
    "by-nd": "NoDerivatives",
    "by-nc": "NonCommercial",
    "by-nc-sa": "NonCommercial-ShareAlike",
    "by-nc-nd": "NonCommercial-NoDerivatives",
}

# GNU licence labels, mapped to their names and versions.
_GNU = {
    "gpl-2.0": "General Public License, version 2",
    "gpl-3.0": "General Public License, version 3",
    "lgpl-2.1": "Lesser General Public License, version 2.1",
    "lgpl-3.0": "Lesser General Public License, version 3",
    "agpl-3.0": "Affero General Public License, version 3",
}

# Short notices and sentences from standard licence headers.
TEMPLATES = (
    *(
        Template(f"cc-{code}", "cc", f"Licensed under CC {code}")
        for code in _CREATIVE_COMMONS
    ),
    *(
        Template(f"cc-{code}", "cc", f"Creative Commons Attribution {name}")
        for code, name in _CREATIVE_COMMONS.items()
    ),
    *(Template(label, "gnu", f"GNU {name}") for label, name in _GNU.items()),
    Template("cc0-1.0", "cc0", "CC0 1.0 Universal Public Domain Dedication"),
    Template("gfdl", "gfdl", "GNU Free Documentation License"),
    Template("apache-2.0", "apache", "Apache License, Version 2.0"),
    Template(
        "mpl-2.0",
        "mozilla",
        "subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    Template("mit", "mit", "under the MIT License"),
    Template(
        "mit",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction",
    ),
    Template(
        "bsd",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    Template(
        "isc",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    Template(
        "unlicense",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Template("reserved", "reserved", "All rights reserved"),
    Template(
        "reserved",
        "reserved",
        "No part of this publication may be reproduced, distributed or transmitted in any form or by any means "
        "without prior written permission",
    ),
)
