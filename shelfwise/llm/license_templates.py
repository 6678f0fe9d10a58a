"""Default license templates: standard notices and short license texts."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license text variant with its SPDX identifier and its kind (one of ``KINDS``)."""

    license: str
    kind: str
    text: str


# Ordered from least to most restrictive.
KINDS = ("public-domain", "permissive", "copyleft", "restricted", "proprietary")

# SPDX identifier -> (kind, names used in license notices).
_LICENSE_NAMES = {
    "AGPL-3.0": ("copyleft", ["the GNU Affero General Public License, version 3"]),
    "Apache-1.1": ("permissive", ["the Apache License, Version 1.1"]),
    "Apache-2.0": (
        "permissive",
        ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    ),
    "Artistic-2.0": ("copyleft", ["the Artistic License 2.0"]),
    "BSD-2-Clause": ("permissive", ["the BSD 2-Clause License"]),
    "BSD-3-Clause": ("permissive", ["the BSD 3-Clause License"]),
    "BSL-1.0": ("permissive", ["the Boost Software License, Version 1.0"]),
    "BUSL-1.1": ("restricted", ["the Business Source License 1.1"]),
    "CC0-1.0": ("public-domain", ["CC0 1.0"]),
    "CDDL-1.0": (
        "copyleft",
        ["the Common Development and Distribution License, Version 1.0"],
    ),
    "EPL-1.0": ("copyleft", ["the Eclipse Public License, version 1.0"]),
    "EPL-2.0": ("copyleft", ["the Eclipse Public License, version 2.0"]),
    "EUPL-1.2": ("copyleft", ["the EUPL, Version 1.2"]),
    "GFDL-1.2": ("copyleft", ["the GNU Free Documentation License, Version 1.2"]),
    "GFDL-1.3": ("copyleft", ["the GNU Free Documentation License, Version 1.3"]),
    "GPL-2.0": ("copyleft", ["the GNU General Public License, version 2"]),
    "GPL-3.0": ("copyleft", ["the GNU General Public License, version 3"]),
    "ISC": ("permissive", ["the ISC License"]),
    "LGPL-2.1": ("copyleft", ["the GNU Lesser General Public License, version 2.1"]),
    "LGPL-3.0": ("copyleft", ["the GNU Lesser General Public License, version 3"]),
    "MIT": ("permissive", ["the MIT License"]),
    "MPL-1.1": ("copyleft", ["the Mozilla Public License, version 1.1"]),
    "MPL-2.0": ("copyleft", ["the Mozilla Public License, version 2.0"]),
    "ODbL-1.0": ("copyleft", ["the Open Database License"]),
    "SSPL-1.0": ("restricted", ["the Server Side Public License"]),
    "Zlib": ("permissive", ["the zlib License"]),
}
# Creative Commons abbreviation -> (kind, full name).
_CREATIVE_COMMONS = {
    "BY": ("permissive", "Attribution"),
    "BY-SA": ("copyleft", "Attribution-ShareAlike"),
    "BY-ND": ("restricted", "Attribution-NoDerivatives"),
    "BY-NC": ("restricted", "Attribution-NonCommercial"),
    "BY-NC-SA": ("restricted", "Attribution-NonCommercial-ShareAlike"),
    "BY-NC-ND": ("restricted", "Attribution-NonCommercial-NoDerivatives"),
}
_LICENSE_NAMES |= {
    f"CC-{abbrev}-{v}": (
        kind,
        [f"CC {abbrev} {v}", f"a Creative Commons {full_name} {v}"],
    )
    for abbrev, (kind, full_name) in _CREATIVE_COMMONS.items()
    for v in ("2.0", "2.5", "3.0", "4.0")
}
# Phrases that precede the license name in a notice.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
)

# Standard wording prescribed by each license.
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution. {third_clause} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND
CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO
EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from this software without
specific prior written permission."""
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms
of the {0} General Public License as published by the Free Software Foundation, either version {1}
of the License, or (at your option) any later version."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the
Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE
AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""
_UNLICENSE = "This is free and unencumbered software released into the public domain."

TEMPLATES = (
    Template("AGPL-3.0", "copyleft", _GNU.format("GNU Affero", "3")),
    Template("Apache-2.0", "permissive", _APACHE),
    Template("BSD-2-Clause", "permissive", _BSD.format(third_clause="")),
    Template("BSD-3-Clause", "permissive", _BSD.format(third_clause=_BSD_THIRD_CLAUSE)),
    Template("GPL-2.0", "copyleft", _GNU.format("GNU", "2")),
    Template("GPL-3.0", "copyleft", _GNU.format("GNU", "3")),
    Template("ISC", "permissive", _ISC),
    Template("LGPL-2.1", "copyleft", _GNU.format("GNU Lesser", "2.1")),
    Template("LGPL-3.0", "copyleft", _GNU.format("GNU Lesser", "3")),
    Template("LicenseRef-All-Rights-Reserved", "proprietary", "All rights reserved."),
    Template("MIT", "permissive", _MIT),
    Template("MPL-2.0", "copyleft", _MOZILLA),
    Template("Unlicense", "public-domain", _UNLICENSE),
    *(
        Template(spdx_id, kind, f"{prefix} {name}.")
        for spdx_id, (kind, names) in _LICENSE_NAMES.items()
        for name in names
        for prefix in _NOTICE_PREFIXES
    ),
)
