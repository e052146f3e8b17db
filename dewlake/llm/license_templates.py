"""Templates for detecting common licenses: full texts, opening paragraphs, file headers and one-line notices."""

import re
from importlib.resources import files
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference `text` for an SPDX `license`. Matches must contain the `required` words, to rule out similar licenses."""

    license: str
    text: str
    required: str


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_NO_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at"""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""

_GNU = """is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} General Public
License as published by the Free Software Foundation, either version {version} of the License"""

_MIT_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE {parties} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_UNLICENSE_TERMS = f"""{_UNLICENSE} In jurisdictions that recognize copyright laws, the author or authors of this
software dedicate any and all copyright interest in the software to the public domain. We make this dedication for the
benefit of the public at large and to the detriment of our heirs and successors. We intend this dedication to be an
overt act of relinquishment in perpetuity of all present and future rights to this software under copyright law.
{_MIT_DISCLAIMER.format(parties="AUTHORS")}"""

_UNLICENSE_LINK = "For more information, please refer to <https://unlicense.org>"

# Required words for each license in the `license_texts` directory. The Affero license is nearly identical to
# GPL 3.0 except for the preamble, so words from the GPL preamble are used to distinguish them.
_LONG_LICENSES = {
    "Apache-2.0": "Apache 2.0 perpetual",
    "CC0-1.0": "CC0 Affirmer",
    "GPL-2.0": "GNU 2 interactively",
    "GPL-3.0": "GNU 3 abuse threatened",
    "LGPL-2.1": "GNU Lesser 2.1 threat",
    "LGPL-3.0": "GNU Lesser 3 subclass",
    "MPL-2.0": "Mozilla 2.0 steward",
}
_END_OF_TERMS_PATTERN = re.compile(r"(?<=END OF TERMS AND CONDITIONS)|(?=Exhibit A - )")


def _load_license_texts(spdx_id: str) -> list[str]:
    """Load the full license text, plus a variant without the appendix (if any), which copies often omit."""
    text = (files(__package__) / "license_texts" / f"{spdx_id}.txt").read_text(
        encoding="utf-8"
    )
    return sorted({text, _END_OF_TERMS_PATTERN.split(text)[0]})


# GNU licenses as (SPDX identifier, variant name, version as written in the license).
_GNU_LICENSES = [
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
    ("AGPL-3.0", "Affero", "3"),
]

# Creative Commons license abbreviations mapped to their full names.
_CC_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_LICENSES = [
    (f"CC-{abbreviation}-{version}", f"{name} {version}")
    for abbreviation, full_name in _CC_TERMS.items()
    for name in (f"CC {abbreviation}", f"Creative Commons {full_name}")
    for version in ("2.0", "3.0", "4.0")
]

_TEXT_TEMPLATES = [
    LicenseTemplate("MIT", _MIT, "hereby sublicense"),
    LicenseTemplate("MIT", "under the MIT License", "MIT License"),
    LicenseTemplate("ISC", _ISC, "hereby fee appear"),
    LicenseTemplate("ISC", "under the ISC License", "ISC License"),
    LicenseTemplate("BSD-2-Clause", _BSD, "Redistributions reproduce"),
    LicenseTemplate("BSD-2-Clause", "under the BSD 2-Clause License", "BSD 2 Clause"),
    LicenseTemplate(
        "BSD-3-Clause", f"{_BSD} {_NO_ENDORSEMENT}", "Redistributions endorse"
    ),
    LicenseTemplate("BSD-3-Clause", "under the BSD 3-Clause License", "BSD 3 Clause"),
    LicenseTemplate("Apache-2.0", _APACHE, "Apache 2.0"),
    LicenseTemplate(
        "Apache-2.0", "under the Apache License, Version 2.0", "Apache 2.0"
    ),
    LicenseTemplate("Apache-2.0", "under the Apache 2.0 License", "Apache 2.0 License"),
    LicenseTemplate("MPL-2.0", _MOZILLA, "Mozilla 2.0"),
    LicenseTemplate("MPL-2.0", "under the Mozilla Public License 2.0", "Mozilla 2.0"),
    LicenseTemplate("Unlicense", _UNLICENSE, "unencumbered"),
    LicenseTemplate("CC0-1.0", "CC0 1.0", "CC0 1.0"),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "All rights reserved", "rights reserved"
    ),
    *(
        LicenseTemplate(spdx_id, _GNU.format(kind=kind, version=v), f"GNU {kind} {v}")
        for spdx_id, kind, v in _GNU_LICENSES
    ),
    *(
        LicenseTemplate(
            spdx_id,
            f"under the GNU {kind} General Public License, version {version}",
            f"GNU {kind} {version}",
        )
        for spdx_id, kind, version in _GNU_LICENSES
    ),
    *(
        LicenseTemplate(spdx_id, f"under {title}", title)
        for spdx_id, title in _CC_LICENSES
    ),
    LicenseTemplate(
        "MIT",
        f"{_MIT} {_MIT_DISCLAIMER.format(parties='AUTHORS OR COPYRIGHT HOLDERS')}",
        "hereby sublicense",
    ),
    LicenseTemplate("ISC", f"{_ISC} {_ISC_DISCLAIMER}", "hereby fee appear"),
    LicenseTemplate(
        "BSD-2-Clause", f"{_BSD} {_BSD_DISCLAIMER}", "Redistributions reproduce"
    ),
    LicenseTemplate(
        "BSD-3-Clause",
        f"{_BSD} {_NO_ENDORSEMENT} {_BSD_DISCLAIMER}",
        "Redistributions endorse",
    ),
    LicenseTemplate("Unlicense", _UNLICENSE_TERMS, "unencumbered"),
    LicenseTemplate(
        "Unlicense", f"{_UNLICENSE_TERMS} {_UNLICENSE_LINK}", "unencumbered"
    ),
    *(
        LicenseTemplate(spdx_id, text, required)
        for spdx_id, required in _LONG_LICENSES.items()
        for text in _load_license_texts(spdx_id)
    ),
]

TEMPLATES = (
    *_TEXT_TEMPLATES,
    *(
        LicenseTemplate(
            spdx_id, f"SPDX-License-Identifier: {spdx_id}", f"SPDX {spdx_id}"
        )
        for spdx_id in sorted({template.license for template in _TEXT_TEMPLATES})
    ),
)
