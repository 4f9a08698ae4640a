"""Public licence texts, notices and digests, keyed by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted"""

ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear
in all copies"""

ISC_DISCLAIMER = """.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""

BSD_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""

BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

ZLIB = """
This software is provided 'as-is', without any express or implied warranty. In no event will the
authors be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the
original software. If you use this software in a product, an acknowledgment in the product
documentation would be appreciated but is not required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being
the original software.

3. This notice may not be removed or altered from any source distribution.
"""

# The opening paragraphs of the two standard Apache file headers.
APACHE_NOTICE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
"""

APACHE_FOUNDATION_NOTICE = """
Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.
See the NOTICE file distributed with this work for additional information regarding copyright
ownership. The ASF licenses this file to You under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License. You may obtain a copy of the
License at
"""

APACHE_HEADER = f"""{APACHE_NOTICE}
    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""

# Maps each SPDX identifier to the licence's usual title and its text.
LICENSE_TEXTS = {
    "MIT": ("MIT License", MIT),
    "ISC": ("ISC License", ISC_GRANT + ISC_CONDITION + ISC_DISCLAIMER),
    "0BSD": ("BSD Zero Clause License", ISC_GRANT + ISC_DISCLAIMER),
    "BSD-2-Clause": ("BSD 2-Clause License", BSD_CONDITIONS + BSD_DISCLAIMER),
    "BSD-3-Clause": (
        "BSD 3-Clause License",
        BSD_CONDITIONS + BSD_NO_ENDORSEMENT + BSD_DISCLAIMER,
    ),
    "Zlib": ("zlib License", ZLIB),
    "Apache-2.0": ("Apache License", APACHE_HEADER),
    "MPL-2.0": ("Mozilla Public License", MPL_HEADER),
}

# Aliases used in licence notices in addition to the SPDX identifier.
LICENSE_NAMES = {
    "MIT": ("MIT License",),
    "ISC": ("ISC License",),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"),
    "GPL-2.0-only": ("GNU General Public License, version 2", "GPL-2.0", "GPLv2"),
    "GPL-3.0-only": ("GNU General Public License, version 3", "GPL-3.0", "GPLv3"),
    "LGPL-3.0-only": ("GNU Lesser General Public License, version 3", "LGPL-3.0"),
    "AGPL-3.0-only": ("GNU Affero General Public License, version 3", "AGPL-3.0"),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International License",),
    "CC-BY-SA-4.0": (
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
}

NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
    "This project is licensed under",
)

# Template for the GNU licence file header, followed by the values for its placeholders.
GNU_NOTICE = """
This {work} is free software; you can redistribute it and/or modify it under the terms of the
GNU {name} Public License as published by the Free Software Foundation; either version
{version}{of_the_license}, or (at your option) any later version.
"""
GNU_WORKS = ("program", "library", "file", "package")
GNU_LICENSES = {
    "GPL-2.0-or-later": ("General", "2"),
    "GPL-3.0-or-later": ("General", "3"),
    "LGPL-2.0-or-later": ("Library General", "2"),
    "LGPL-2.1-or-later": ("Lesser General", "2.1"),
    "LGPL-3.0-or-later": ("Lesser General", "3"),
    "AGPL-3.0-or-later": ("Affero General", "3"),
}

# Precomputed ``license_digests`` output for licences too long to inline: first for the published
# text, then for the text truncated after "END OF TERMS AND CONDITIONS", as projects often ship it.
DIGESTS = {
    "Apache-2.0": (
        "465c0b1710f277ed651a3b35aacd3e49cb686e679f396dd77faef754769697c8",
        "108472c690cd6c30d0f89b9d8902ac6eae5a43c1cf01710dc5389b04dada733a",
    ),
    "Artistic-1.0-Perl": (
        "5f57d6b61084743b67446ff3e70e44dffcfa2c06c2d4c951b32fe38987af371a",
    ),
    "CC0-1.0": ("b721575ca5fb1bf68a95a5bfbee82f7452e409712204268fb6af0fa054b2d22a",),
    "GFDL-1.2-only": (
        "addb910c36e51ff5cf47135e4af33f21e95f6538f8d458c6b53548c348146663",
    ),
    "GFDL-1.3-only": (
        "1c69351d70f093fb02eadb6f1093f8d31d33bca853fac3a726baccb111c2fc47",
    ),
    "GPL-1.0-only": (
        "415e1cbe182c8e01d8eef529a7989e725e12684f9996e71989919c2c294624d8",
        "a55397f8727ae7acc389584246534d95bed1ac7c8d39baeafa4eccdb4c20637b",
    ),
    "GPL-2.0-only": (
        "8e82fba5a143a26bc28aa8637f3d6d50d4e1a5f2148954b0cd670a0b2e1632ae",
        "f7eff6292492707fab3a3277d4686cf29741010e825652bc6290276be5f88017",
    ),
    "GPL-3.0-only": (
        "b689a527ff3330ae8fefb6c4db95a9e7c8268acb7d9938fae86558fb2dfd560e",
        "7fcd902aa0da0d6989674f01ac9882fb3e8c4fe407ed1a8282b525465b261903",
    ),
    "LGPL-2.0-only": (
        "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4",
        "8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674",
    ),
    "LGPL-2.1-only": (
        "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce",
        "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9",
    ),
    "LGPL-3.0-only": (
        "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98",
    ),
    "MPL-1.1": ("6a73418c469b880b609f6c16f1c936e49c495fe907a7e1c4f270c4a290179d6d",),
    "MPL-2.0": ("86def89f6c27e0d338c450dcb879a9cb010f8115eadfcaf3b374f338af6f9723",),
}


def known_digests() -> Iterator[tuple[str, str]]:
    """Return ``(license_id, digest)`` pairs for the licences with precomputed digests."""
    return (
        (license_id, digest)
        for license_id, digests in DIGESTS.items()
        for digest in digests
    )


def known_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(license_id, text)`` pairs for every known variant of a licence text or notice."""
    yield "LicenseRef-All-Rights-Reserved", "All rights reserved."
    yield "Apache-2.0", APACHE_NOTICE
    yield "Apache-2.0", APACHE_FOUNDATION_NOTICE
    for license_id, (name, version) in GNU_LICENSES.items():
        for work, suffix in product(GNU_WORKS, (" of the License", "")):
            notice = GNU_NOTICE.format(
                work=work, name=name, version=version, of_the_license=suffix
            )
            yield license_id, notice
    for license_id, (title, text) in LICENSE_TEXTS.items():
        for heading in ("", title, f"The {title}", f"The {title} ({license_id})"):
            yield license_id, heading + text
    for license_id, aliases in LICENSE_NAMES.items():
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        for prefix in NOTICE_PREFIXES:
            for name in (license_id, *aliases):
                for article in ("", "the ", "a "):
                    yield license_id, f"{prefix} {article}{name}."
