"""Built-in catalogue of full licence texts, headers and common one-line notices, keyed by SPDX identifier.

Long licences are stored in `license_files`, verbatim as published by their stewards.
"""

from collections.abc import Iterator
from importlib import resources
from itertools import accumulate, product

ALL_RIGHTS_RESERVED_ID = "LicenseRef-All-Rights-Reserved"

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

{0} Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
{1} Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{2}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

# Accepted bullet and numbering styles for the first three clauses of a list.
_LIST_MARKERS = (("*", "1", "a", "i"), ("*", "2", "b", "ii"), ("*", "3", "c", "iii"))
_SHORT_TEXTS = {
    "MIT": [_MIT],
    "BSD-2-Clause": [
        _BSD.format(*markers, "") for markers in product(*_LIST_MARKERS[:2])
    ],
    "BSD-3-Clause": [
        _BSD.format(*markers, f"{third} {_BSD_THIRD_CLAUSE}")
        for *markers, third in product(*_LIST_MARKERS)
    ],
    "ISC": [_ISC.format(condition=_ISC_CONDITION)],
    "0BSD": [_ISC.format(condition="")],
    "Apache-2.0": [_APACHE_HEADER],
    "MPL-2.0": [_MPL_HEADER],
}
# The text after this marker explains how to apply the licence, and copies often omit it.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"

# Maps each SPDX identifier to its category and the names used for it in titles and notices.
_LICENSE_NAMES = {
    "MIT": ("permissive", ["MIT License", "MIT License (MIT)"]),
    "BSD-2-Clause": ("permissive", ["BSD 2-Clause License", "Simplified BSD License"]),
    "BSD-3-Clause": ("permissive", ["BSD 3-Clause License", "New BSD License"]),
    "ISC": ("permissive", ["ISC License"]),
    "0BSD": ("permissive", ["BSD Zero Clause License"]),
    "Apache-2.0": ("permissive", ["Apache License, Version 2.0", "Apache License 2.0"]),
    "MPL-2.0": (
        "copyleft",
        ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    ),
    "GPL-2.0-only": (
        "copyleft",
        ["GNU General Public License, version 2", "GNU GPL v2", "GPLv2"],
    ),
    "GPL-3.0-only": (
        "copyleft",
        ["GNU General Public License, version 3", "GNU GPL v3", "GPLv3"],
    ),
    "LGPL-2.1-only": (
        "copyleft",
        ["GNU Lesser General Public License, version 2.1", "LGPLv2.1"],
    ),
    "LGPL-3.0-only": (
        "copyleft",
        ["GNU Lesser General Public License, version 3", "LGPLv3"],
    ),
    "AGPL-3.0-only": (
        "copyleft",
        ["GNU Affero General Public License, version 3", "AGPLv3"],
    ),
    "CC0-1.0": ("public domain", ["CC0", "CC0 1.0 Universal"]),
    "Unlicense": ("public domain", []),
    "Artistic-1.0-Perl": ("permissive", []),
    "MPL-1.1": ("copyleft", ["Mozilla Public License, Version 1.1"]),
    "GPL-1.0-only": ("copyleft", []),
    "LGPL-2.0-only": ("copyleft", ["GNU Library General Public License, version 2"]),
    "GFDL-1.2-only": ("copyleft", ["GNU Free Documentation License, Version 1.2"]),
    "GFDL-1.3-only": ("copyleft", ["GNU Free Documentation License, Version 1.3"]),
}
_CREATIVE_COMMONS = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "restricted",
    "BY-NC": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC-ND": "restricted",
}
_SUBJECTS = (
    "",
    "This work is",
    "This software is",
    "This project is",
    "This file is",
    "Content is",
)
_VERBS = ("licensed under", "released under", "distributed under", "available under")
_ARTICLES = ("", "the", "the terms of the")


def iter_license_texts() -> Iterator[tuple[str, str, str]]:
    """Yield `(license_id, category, text)` for every text variant of each licence."""
    cc_licenses = {
        f"CC-{terms}-{version}": (category, [f"CC {terms} {version} License"])
        for (terms, category), version in product(
            _CREATIVE_COMMONS.items(), ("3.0", "4.0")
        )
    }
    for license_id, (category, names) in (_LICENSE_NAMES | cc_licenses).items():
        for notice_parts in product(_SUBJECTS, _VERBS, _ARTICLES, [license_id, *names]):
            yield license_id, category, " ".join(notice_parts)
        yield license_id, category, f"SPDX-License-Identifier: {license_id}"
        for title, text in product(
            ["", *names, *(f"The {name}" for name in names)],
            _SHORT_TEXTS.get(license_id, ()),
        ):
            yield license_id, category, f"{title}\n\n{text}"
        if (
            file := resources.files(__package__) / "license_files" / f"{license_id}.txt"
        ).is_file():
            for text in dict.fromkeys(
                accumulate(file.read_text("utf-8").partition(_END_OF_TERMS))
            ):
                yield license_id, category, text
    yield ALL_RIGHTS_RESERVED_ID, "restricted", "All rights reserved."
