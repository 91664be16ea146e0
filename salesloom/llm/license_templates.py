"""Text templates for detecting common licences, labelled by SPDX identifier."""

from __future__ import annotations

from salesloom.llm.license_verdict import RIGHTS_RESERVED

# Common phrasings of one-line licence notices.
_PHRASES = (
    "Licensed under {}",
    "Released under {}",
    "Distributed under the terms of {}",
    "This work is licensed under {}",
    "This source code is licensed under {}",
)

_NAMES = {
    "AGPL-3.0": (
        "the GNU Affero General Public License, version 3",
        "the AGPLv3 license",
    ),
    "Apache-2.0": ("the Apache License, Version 2.0",),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-ND-4.0": (
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": (
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GPLv2 license"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GPLv3 license"),
    "ISC": ("the ISC License",),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": (
        "the GNU Lesser General Public License, version 3",
        "the LGPLv3 license",
    ),
    "MIT": ("the MIT License",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
    "Unlicense": ("the Unlicense",),
}

_GNU_HEADER = (
    "This {} is free software: you can redistribute it and/or modify it under the terms of the"
    " GNU {} Public License as published by the Free Software Foundation, either version {} of"
    " the License, or (at your option) any later version."
)

_BSD_TEXT = (
    "Redistribution and use in source and binary forms, with or without modification, are"
    " permitted provided that the following conditions are met: Redistributions of source code"
    " must retain the above copyright notice, this list of conditions and the following"
    " disclaimer. Redistributions in binary form must reproduce the above copyright notice,"
    " this list of conditions and the following disclaimer in the documentation and/or other"
    " materials provided with the distribution. "
)
_BSD_THIRD_CLAUSE = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to"
    " endorse or promote products derived from this software without specific prior written"
    " permission. "
)
_BSD_ADVERTISING_CLAUSE = (
    "All advertising materials mentioning features or use of this software must display the"
    " following acknowledgement: This product includes software developed by the copyright holder. "
)
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS'
    " OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF"
    " MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE"
    " COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,"
    " EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF"
    " SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)"
    " HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR"
    " TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE,"
    " EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)

_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
    " without fee is hereby granted, provided that the above copyright notice and this"
    " permission notice appear in all copies. "
)
_ISC_DISCLAIMER = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS'
    " SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL"
    " THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY"
    " DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF"
    " CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE"
    " OR PERFORMANCE OF THIS SOFTWARE."
)

_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
    ' software and associated documentation files (the "Software"), to deal in the Software'
    " without restriction, including without limitation the rights to use, copy, modify,"
    " merge, publish, distribute, sublicense, and/or sell copies of the Software, and to"
    " permit persons to whom the Software is furnished to do so, subject to the following"
    " conditions: "
)
_MIT_CONDITIONS = (
    "The above copyright notice and this permission notice shall be included in all copies or"
    ' substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF'
    " ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF"
    " MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE"
    " AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN"
    " AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE"
    " SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)

# Titles, standard headers and grant clauses taken from the licence texts.
_WORDING = {
    "AGPL-3.0": (
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
        _GNU_HEADER.format("program", "Affero General", "3"),
    ),
    "Apache-2.0": (
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this'
        " file except in compliance with the License. You may obtain a copy of the License at",
    ),
    "BSD-2-Clause": (_BSD_TEXT, _BSD_TEXT + _BSD_DISCLAIMER),
    "BSD-3-Clause": (
        _BSD_THIRD_CLAUSE,
        _BSD_TEXT + _BSD_THIRD_CLAUSE,
        _BSD_TEXT + _BSD_THIRD_CLAUSE + _BSD_DISCLAIMER,
    ),
    "BSD-4-Clause": (
        _BSD_TEXT + _BSD_ADVERTISING_CLAUSE + _BSD_THIRD_CLAUSE,
        _BSD_TEXT + _BSD_ADVERTISING_CLAUSE + _BSD_THIRD_CLAUSE + _BSD_DISCLAIMER,
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "GPL-2.0": (
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
        _GNU_HEADER.format("program", "General", "2"),
    ),
    "GPL-3.0": (
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        _GNU_HEADER.format("program", "General", "3"),
    ),
    "ISC": (_ISC_GRANT, _ISC_GRANT + _ISC_DISCLAIMER),
    "LGPL-2.0": (
        "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991",
        _GNU_HEADER.format("library", "Library General", "2"),
    ),
    "LGPL-2.1": (
        "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
        _GNU_HEADER.format("library", "Lesser General", "2.1"),
    ),
    "LGPL-3.0": (
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        _GNU_HEADER.format("library", "Lesser General", "3"),
    ),
    RIGHTS_RESERVED: ("All rights reserved.",),
    "MIT": (_MIT_GRANT, _MIT_GRANT + _MIT_CONDITIONS),
    "MPL-2.0": (
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If"
        " a copy of the MPL was not distributed with this file, You can obtain one at"
        " https://mozilla.org/MPL/2.0/.",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
}

# (SPDX identifier, template text) pairs; a licence can have several templates.
TEMPLATES = (
    *((spdx, text) for spdx, texts in _WORDING.items() for text in texts),
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in _NAMES),
    *(
        (spdx, phrase.format(name))
        for spdx, names in _NAMES.items()
        for name in names
        for phrase in _PHRASES
    ),
)
