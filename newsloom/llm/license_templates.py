"""Notices and characteristic paragraphs of common licences, keyed by SPDX identifier.

The longer templates are quoted from the licence texts and their standard headers.
"""

_GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the
terms of the GNU {kind} Public License as published by the Free Software Foundation, either version
{version} of the License, or (at your option) any later version."""

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:"""

_MIT_CONDITIONS = """The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY
OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT
OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""

_APACHE_DISCLAIMER = """http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law
or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: Redistributions of
source code must retain the above copyright notice, this list of conditions and the following
disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written
permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v.
2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

# Maps Creative Commons condition codes to their full names.
_CC_CONDITION_NAMES = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}


def _build_gnu_templates(
    variant: str, version: str, work_type: str = "program"
) -> list[str]:
    notice = f"Licensed under the GNU {variant} Public License, version {version}"
    return [notice, _GNU_HEADER.format(work=work_type, kind=variant, version=version)]


def _build_creative_commons_templates(code: str) -> list[str]:
    name = "-".join(_CC_CONDITION_NAMES[part] for part in code.split("-"))
    return [
        f"Licensed under CC {code} 4.0",
        f"Licensed under a Creative Commons {name} 4.0 International License",
    ]


TEMPLATES = {
    "AGPL-3.0": _build_gnu_templates("Affero General", "3"),
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        _APACHE_HEADER,
        f"{_APACHE_HEADER} {_APACHE_DISCLAIMER}",
    ],
    "BSD-2-Clause": [
        "Licensed under the BSD 2-Clause License",
        f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}",
    ],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License",
        f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
    ],
    **{
        f"CC-{code}-4.0": _build_creative_commons_templates(code)
        for code in ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
    },
    "CC0-1.0": [
        "Licensed under CC0 1.0 Universal",
        "This work is marked with CC0 1.0 Universal",
    ],
    "GPL-2.0": _build_gnu_templates("General", "2"),
    "GPL-3.0": _build_gnu_templates("General", "3"),
    "ISC": ["Licensed under the ISC License", _ISC_GRANT],
    "LGPL-2.1": _build_gnu_templates("Lesser General", "2.1", "library"),
    "LGPL-3.0": _build_gnu_templates("Lesser General", "3", "library"),
    "LicenseRef-Proprietary": ["All rights reserved"],
    "MIT": [
        "Licensed under the MIT License",
        _MIT_GRANT,
        f"{_MIT_GRANT} {_MIT_CONDITIONS}",
    ],
    "MPL-2.0": ["Licensed under the Mozilla Public License, version 2.0", _MPL_HEADER],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
}
