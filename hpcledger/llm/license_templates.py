"""Default licence templates: generated one-line notices, plus the text of short licences and licence headers."""

# GNU licences as (SPDX prefix, licence type, version).
_GNU_LICENSES = (
    ("GPL", "General", "2.0"),
    ("GPL", "General", "3.0"),
    ("LGPL", "Library General", "2.0"),
    ("LGPL", "Lesser General", "2.1"),
    ("LGPL", "Lesser General", "3.0"),
    ("AGPL", "Affero General", "3.0"),
)

# Creative Commons licence terms, keyed by abbreviation.
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}

# Maps each SPDX identifier to the names used for that licence in notices.
LICENSE_NAMES = {
    "MIT": ("the MIT License",),
    "ISC": ("the ISC License",),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
    **{
        f"{family}-{version}": (
            f"the GNU {kind} Public License, version {version.removesuffix('.0')}",
            f"the GNU {family} v{version.removesuffix('.0')}",
        )
        for family, kind, version in _GNU_LICENSES
    },
    "CC0-1.0": ("CC0 1.0",),
    **{
        f"CC-{'-'.join(terms)}-{version}": (
            f"CC {'-'.join(terms)} {version}",
            f"a Creative Commons {'-'.join(map(_CREATIVE_COMMONS_TERMS.get, terms))} {version} {jurisdiction} License",
        )
        for terms in (
            ("BY", *usage, *adaptation)
            for usage in ((), ("NC",))
            for adaptation in ((), ("SA",), ("ND",))
        )
        for version, jurisdiction in (("3.0", "Unported"), ("4.0", "International"))
    },
}

# Notices for different licences differ by only a few words, so these patterns disambiguate them. A normalised passage
# must contain all of a template's names and versions, and exactly the same qualifiers and negations.
LICENSE_NAME_PATTERN = (
    r"\b(?:mit|isc|bsd|apache|mozilla|gnu)\b"
    r"|(?:(?<=version )|(?<=\bv)|(?<=\bv ))[1-9](?: [1-9])?\b|\b[1-9](?= 0\b| clause)"
)
LICENSE_QUALIFIER_PATTERN = (
    r"\b(?:nc|nd|sa|noncommercial|sharealike|lesser|affero|lgpl|agpl)\b|\bnoderiv|\blibrary(?= general)"
    r"|\b(?:not|never|no longer|isn t)(?= (?:licensed|released|distributed|under)\b)"
)

NOTICES = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under the terms of {}.",
    "This work is licensed under {}.",
    "This project is licensed under {}.",
)

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""

_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and any express or
implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct,
indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of
substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any
theory of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in
any way out of the use of this software, even if advised of the possibility of such damage."""

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""

_MIT_CONDITIONS = """The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software. The software is provided "as is", without warranty of any kind, express or
implied, including but not limited to the warranties of merchantability, fitness for a particular purpose and
noninfringement. In no event shall the authors or copyright holders be liable for any claim, damages or other
liability, whether in an action of contract, tort or otherwise, arising from, out of or in connection with the
software or the use or other dealings in the software."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{} Public License as published by the Free Software Foundation, either version {} of the License, or (at your
option) any later version."""

_MOZILLA_HEADER = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."

TEMPLATES: tuple[tuple[str, str], ...] = (
    *(
        (spdx, notice.format(name))
        for spdx, names in LICENSE_NAMES.items()
        for name in names
        for notice in NOTICES
    ),
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in LICENSE_NAMES),
    ("MIT", _MIT_GRANT),
    ("MIT", f"{_MIT_GRANT} {_MIT_CONDITIONS}"),
    ("ISC", _ISC_GRANT),
    ("BSD-2-Clause", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", _BSD_ENDORSEMENT),
    ("Apache-2.0", _APACHE_HEADER),
    ("MPL-2.0", _MOZILLA_HEADER),
    *(
        (f"{family}-{version}", _GNU_HEADER.format(kind, version.removesuffix(".0")))
        for family, kind, version in _GNU_LICENSES
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
)
