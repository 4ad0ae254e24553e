"""Default templates for license detection."""

from __future__ import annotations

from typing import NamedTuple

# Categories of license terms, ordered from least to most restrictive.
TERMS = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "reserved",
)


class Template(NamedTuple):
    """A reference text for a license. ``terms`` is one of ``TERMS``."""

    license: str
    terms: str
    text: str


# Maps each SPDX identifier to its terms, followed by the names used for it in license notices.
_LICENSES = {
    "CC0-1.0": (
        "public_domain",
        "CC0 1.0",
        "the Creative Commons CC0 1.0 Universal Public Domain Dedication",
    ),
    "Unlicense": ("public_domain", "the Unlicense"),
    "MIT": ("permissive", "the MIT License"),
    "ISC": ("permissive", "the ISC License"),
    "BSD-2-Clause": ("permissive", "the BSD 2-Clause License"),
    "BSD-3-Clause": ("permissive", "the BSD 3-Clause License"),
    "Apache-2.0": (
        "permissive",
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
        "the Apache License 2.0",
    ),
    "CC-BY-4.0": (
        "permissive",
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "MPL-2.0": ("copyleft", "the Mozilla Public License, version 2.0"),
    "LGPL-2.1": ("copyleft", "the GNU Lesser General Public License, version 2.1"),
    "LGPL-3.0": ("copyleft", "the GNU Lesser General Public License, version 3"),
    "GPL-2.0": (
        "copyleft",
        "the GNU General Public License, version 2",
        "the GNU GPL v2",
    ),
    "GPL-3.0": (
        "copyleft",
        "the GNU General Public License, version 3",
        "the GNU GPL v3",
    ),
    "AGPL-3.0": ("copyleft", "the GNU Affero General Public License, version 3"),
    "GFDL-1.3": ("copyleft", "the GNU Free Documentation License, version 1.3"),
    "CC-BY-SA-4.0": (
        "copyleft",
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "no_derivatives",
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "non_commercial",
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": (
        "non_commercial",
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "CC-BY-NC-ND-4.0": (
        "non_commercial",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ),
}

# Prefixes of one-sentence license notices.
_OPENINGS = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)

# Published texts of short licenses and standard file headers of long ones.
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: """
_MIT_REST = """The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution. """
_BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission. """
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""
_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""
_GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU
{kind} Public License as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version."""

_TEXTS = (
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("MIT", _MIT_GRANT),
    ("MIT", _MIT_GRANT + _MIT_REST),
    ("ISC", _ISC_GRANT),
    ("BSD-2-Clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    ("BSD-3-Clause", _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER),
    ("Apache-2.0", _APACHE_HEADER),
    ("MPL-2.0", _MPL_HEADER),
    (
        "LGPL-2.1",
        _GNU_HEADER.format(work="library", kind="Lesser General", version="2.1"),
    ),
    (
        "LGPL-3.0",
        _GNU_HEADER.format(work="library", kind="Lesser General", version="3"),
    ),
    ("GPL-2.0", _GNU_HEADER.format(work="program", kind="General", version="2")),
    ("GPL-3.0", _GNU_HEADER.format(work="program", kind="General", version="3")),
    (
        "AGPL-3.0",
        _GNU_HEADER.format(work="program", kind="Affero General", version="3"),
    ),
)


def _build_notices(name: str) -> list[str]:
    """Build one-sentence notices, skipping prefixes so much longer than ``name`` that they would match any license."""
    return [
        f"{prefix} {name}."
        for prefix in _OPENINGS
        if len(prefix.split()) <= 2 * len(name.split())
    ]


DEFAULT_TEMPLATES = (
    Template("LicenseRef-Reserved", "reserved", "All rights reserved."),
    *(Template(spdx, _LICENSES[spdx][0], text) for spdx, text in _TEXTS),
    *(
        Template(spdx, terms, notice)
        for spdx, (terms, *names) in _LICENSES.items()
        for name in names
        for notice in _build_notices(name)
    ),
)
