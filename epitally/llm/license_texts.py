"""Built-in license texts and notices, keyed by SPDX identifier."""

from collections.abc import Iterator

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted
"""

_ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies."

_ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.
"""

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at
"""

_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later
version.
"""

# Full text for short licenses; the first paragraph of the standard file header for long ones.
TEXTS = {
    "0BSD": _ISC_GRANT + _ISC_DISCLAIMER,
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "GPL-2.0-or-later": _GNU_HEADER.format(2),
    "GPL-3.0-or-later": _GNU_HEADER.format(3),
    "ISC": _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": _MIT,
    "MPL-2.0": _MOZILLA_HEADER,
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

# License aliases used in titles and notices, in addition to the SPDX identifier.
_NAMES = {
    "AGPL-3.0-only": (
        "GNU Affero General Public License, version 3",
        "AGPLv3",
        "AGPL-3.0",
    ),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0"),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    "GPL-2.0-only": (
        "GNU General Public License, version 2",
        "GNU General Public License v2.0",
        "GPLv2",
        "GPL-2.0",
    ),
    "GPL-3.0-only": (
        "GNU General Public License, version 3",
        "GNU General Public License v3.0",
        "GPLv3",
        "GPL-3.0",
    ),
    "LGPL-2.1-only": (
        "GNU Lesser General Public License, version 2.1",
        "LGPLv2.1",
        "LGPL-2.1",
    ),
    "LGPL-3.0-only": (
        "GNU Lesser General Public License, version 3",
        "LGPLv3",
        "LGPL-3.0",
    ),
    "MIT": ("MIT License (MIT)",),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"),
}

_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_COMMONS_LICENSES = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
_COMMONS_VERSIONS = {"3.0": "Unported", "4.0": "International"}

# Phrases that precede the license name in a one-sentence notice.
_SUBJECTS = ("", "This work is", "This project is", "This software is", "This file is")
_VERBS = ("licensed under", "released under", "distributed under")
_TAGS = ("SPDX-License-Identifier:", "License:")


def iter_license_texts() -> Iterator[tuple[str, str]]:
    """Yield (SPDX identifier, text) pairs for every notice and for every license text with and without a title."""
    aliases_by_id = dict.fromkeys(TEXTS, ()) | _NAMES
    for code in _COMMONS_LICENSES:
        terms = "-".join(_COMMONS_TERMS[term] for term in code.split("-"))
        for version, scope in _COMMONS_VERSIONS.items():
            aliases_by_id[f"CC-{code}-{version}"] = (
                f"Creative Commons {terms} {version} {scope} License",
            )

    for identifier, aliases in aliases_by_id.items():
        names = (identifier, f"{identifier} License", *aliases)
        titles = [f"{article} {name}" for name in names for article in ("", "the", "a")]
        yield from ((identifier, f"{tag} {name}") for tag in _TAGS for name in names)
        for prefix in (f"{subject} {verb}" for subject in _SUBJECTS for verb in _VERBS):
            yield from ((identifier, f"{prefix} {title}") for title in titles)
        if identifier in TEXTS:
            yield from (
                (identifier, f"{title}\n{TEXTS[identifier]}") for title in ("", *titles)
            )
