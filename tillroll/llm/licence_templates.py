"""Templates for the notices and published texts of common licences."""

from typing import NamedTuple


class Template(NamedTuple):
    """One text variant of a licence. ``licence`` is its SPDX identifier, if any, and ``terms`` is its category."""

    licence: str
    terms: str
    text: str


# Phrases that precede the licence name in a one-line notice.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
    "This work is licensed under",
    "This project is licensed under",
)

# Maps each licence to its category, followed by its aliases.
_SOFTWARE = {
    "MIT": ("permissive", "the MIT License"),
    "Apache-2.0": (
        "permissive",
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
    ),
    "BSD-2-Clause": ("permissive", "the BSD 2-Clause License"),
    "BSD-3-Clause": ("permissive", "the BSD 3-Clause License"),
    "ISC": ("permissive", "the ISC License"),
    "MPL-2.0": ("copyleft", "the Mozilla Public License, Version 2.0"),
    "GPL-2.0": ("copyleft", "the GNU General Public License, version 2", "the GPLv2"),
    "GPL-3.0": ("copyleft", "the GNU General Public License, version 3", "the GPLv3"),
    "LGPL-2.1": (
        "copyleft",
        "the GNU Lesser General Public License, version 2.1",
        "the LGPLv2.1",
    ),
    "LGPL-3.0": (
        "copyleft",
        "the GNU Lesser General Public License, version 3",
        "the LGPLv3",
    ),
    "AGPL-3.0": (
        "copyleft",
        "the GNU Affero General Public License, version 3",
        "the AGPLv3",
    ),
    "CC0-1.0": ("public-domain", "CC0 1.0 Universal"),
    "Unlicense": ("public-domain",),
    "All-Rights-Reserved": ("proprietary",),
}

# Creative Commons licences as (code, category, full name).
_CREATIVE_COMMONS = (
    ("BY", "permissive", "Attribution"),
    ("BY-SA", "copyleft", "Attribution-ShareAlike"),
    ("BY-ND", "no-derivatives", "Attribution-NoDerivatives"),
    ("BY-NC", "non-commercial", "Attribution-NonCommercial"),
    ("BY-NC-SA", "non-commercial", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "non-commercial", "Attribution-NonCommercial-NoDerivatives"),
)

_LICENCES = _SOFTWARE | {
    f"CC-{code}-{version}": (
        category,
        f"CC {code} {version}",
        f"a Creative Commons {name} {version} {scope} License",
    )
    for code, category, name in _CREATIVE_COMMONS
    for version, scope in (("3.0", "Unported"), ("4.0", "International"))
}

# Official licence texts and file headers.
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

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_3 = f"""{_BSD_2}
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public
License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later
version."""

_TEXTS = {
    "MIT": _MIT,
    "Apache-2.0": _APACHE,
    "BSD-2-Clause": _BSD_2,
    "BSD-3-Clause": _BSD_3,
    "ISC": _ISC,
    "MPL-2.0": _MPL,
    "GPL-2.0": _GNU.format("General", 2),
    "GPL-3.0": _GNU.format("General", 3),
    "LGPL-2.1": _GNU.format("Lesser General", 2.1),
    "LGPL-3.0": _GNU.format("Lesser General", 3),
    "AGPL-3.0": _GNU.format("Affero General", 3),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "All-Rights-Reserved": "All rights reserved.",
}


def _template_texts(licence: str, aliases: list[str]) -> list[str]:
    """Return a licence's notices, SPDX tag, published text and that text's first paragraph (the grant clause)."""
    notices = [f"{prefix} {alias}." for alias in aliases for prefix in _NOTICE_PREFIXES]
    texts = (
        [_TEXTS[licence], _TEXTS[licence].split("\n\n")[0]] if licence in _TEXTS else []
    )
    return list(
        dict.fromkeys([*notices, f"SPDX-License-Identifier: {licence}", *texts])
    )


TEMPLATES = tuple(
    Template(licence, category, text)
    for licence, (category, *aliases) in _LICENCES.items()
    for text in _template_texts(licence, aliases)
)
