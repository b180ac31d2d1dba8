"""Training data and confirmation templates for the licence classifier."""

from __future__ import annotations

import itertools
from typing import NamedTuple

UNKNOWN = "unknown"


class LicenseFamily(NamedTuple):
    """A licence family's common ``names`` and ``passages`` from its standard notices."""

    names: tuple[str, ...]
    passages: tuple[str, ...] = ()


# Common names of public licences and short excerpts from their published notices.
FAMILIES = {
    "AGPL": LicenseFamily(
        ("GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPLv3"),
        (
            "the GNU Affero General Public License as published by the Free Software Foundation",
        ),
    ),
    "Apache": LicenseFamily(
        ("Apache License", "Apache Licence", "Apache Software License", "Apache-2.0"),
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
            "file except in compliance with the License.",
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
            "Licensed to the Apache Software Foundation (ASF) under one or more contributor "
            "license agreements.",
        ),
    ),
    "BSD": LicenseFamily(
        (
            "BSD License",
            "BSD Licence",
            "BSD-2-Clause",
            "BSD-3-Clause",
            "BSD-style license",
        ),
        (
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met:",
            "Redistributions of source code must retain the above copyright notice, this list of "
            "conditions and the following disclaimer.",
        ),
    ),
    "CC-BY": LicenseFamily(
        ("CC BY 4.0", "CC BY 3.0", "CC-BY license", "Creative Commons Attribution"),
        (
            "To view a copy of this license, visit https://creativecommons.org/licenses/by/4.0/",
        ),
    ),
    "CC-BY-NC": LicenseFamily(
        (
            "CC BY-NC",
            "CC BY-NC-SA",
            "CC BY-NC-ND",
            "Creative Commons Attribution-NonCommercial",
            "Creative Commons Attribution-NonCommercial-ShareAlike",
            "Creative Commons Attribution-NonCommercial-NoDerivatives",
        ),
        (
            "To view a copy of this license, visit https://creativecommons.org/licenses/by-nc/4.0/",
        ),
    ),
    "CC-BY-ND": LicenseFamily(
        (
            "CC BY-ND",
            "Creative Commons Attribution-NoDerivatives",
            "Creative Commons Attribution-NoDerivs",
        ),
        (
            "To view a copy of this license, visit https://creativecommons.org/licenses/by-nd/4.0/",
        ),
    ),
    "CC-BY-SA": LicenseFamily(
        (
            "CC BY-SA",
            "Creative Commons Attribution-ShareAlike",
            "Creative Commons Attribution-Share Alike",
        ),
        (
            "To view a copy of this license, visit https://creativecommons.org/licenses/by-sa/4.0/",
        ),
    ),
    "GPL": LicenseFamily(
        (
            "GNU General Public License",
            "GNU GPL",
            "GPL-2.0",
            "GPL-3.0",
            "GPLv2",
            "GPLv3",
        ),
        (
            "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU General Public License as published by the Free Software Foundation",
            "You should have received a copy of the GNU General Public License along with this "
            "program.",
        ),
    ),
    "ISC": LicenseFamily(
        ("ISC License", "ISC Licence"),
        (
            "SPDX-License-Identifier: ISC",
            "Permission to use, copy, modify, and/or distribute this software for any purpose "
            "with or without fee is hereby granted",
        ),
    ),
    "LGPL": LicenseFamily(
        (
            "GNU Lesser General Public License",
            "GNU Library General Public License",
            "GNU LGPL",
            "LGPL-2.1",
            "LGPL-3.0",
            "LGPLv3",
        ),
        (
            "the GNU Lesser General Public License as published by the Free Software Foundation",
        ),
    ),
    "MIT": LicenseFamily(
        ("MIT License", "MIT Licence", "MIT-style license", "Expat License"),
        (
            "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files",
            "The above copyright notice and this permission notice shall be included in all "
            "copies or substantial portions of the Software.",
        ),
    ),
    "MPL": LicenseFamily(
        ("Mozilla Public License", "MPL-1.1", "MPL-2.0"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "If a copy of the MPL was not distributed with this file, You can obtain one at",
        ),
    ),
    "proprietary": LicenseFamily(
        ("proprietary license", "End User License Agreement"),
        (
            "All rights reserved.",
            "Proprietary and confidential.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
            "No part of this publication may be reproduced without prior written permission.",
        ),
    ),
    "public-domain": LicenseFamily(
        ("CC0", "Creative Commons Zero", "Public Domain Dedication", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work has been dedicated to the public domain.",
        ),
    ),
}

# Templates for licence grants, and version suffixes for the licence name.
_GRANT_TEMPLATES = (
    "{}",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "Licensed under {}.",
    "This project is released under the {}.",
    "This work is licensed under a {} License.",
    "Distributed under the terms of the {}; see the LICENSE file for details.",
    "Text is available under the {}; additional terms may apply.",
    "Copyright the authors. All rights reserved. Use of this source code is governed by the {}.",
    "This program is free software: you can redistribute it and/or modify it under the {}.",
)
_VERSIONS = (
    "",
    " 4.0",
    ", version 2.0",
    " 4.0 International",
    "",
    ", version 3",
    " v1.0 or later",
)
_NOTICE_TEMPLATES = (
    "{}",
    "Copyright (c) the authors. {}",
    "{} See the LICENSE file for details.",
)

# Negative examples: unlisted licences, and synthetic sentences with similar words but no grant.
_OTHER_LICENSES = (
    "Artistic License",
    "Boost Software License",
    "Eclipse Public License",
    "European Union Public Licence",
    "GNU Free Documentation License",
    "Open Font License",
    "same terms as the original",
)
_HARD_NEGATIVES = (
    "You need a driving license to rent a car.",
    "The museum is open to the general public free of charge.",
    "They studied at MIT before moving to Mozilla.",
    "Restart the Apache web server after changing this file.",
    "The GNU tools behave differently from the BSD ones.",
    "All seats are reserved, and members have equal voting rights.",
    "Permission is granted by the administrator of the domain.",
    "Please reply by email and cc the team.",
    "Version 2.0 of the software was released in spring.",
    "What is the difference between the MIT License and the Apache License?",
    "Is the GNU General Public License compatible with the BSD License?",
    "A creative campaign was debated in the House of Commons.",
)


def training_paragraphs(families: dict[str, LicenseFamily]) -> list[tuple[str, str]]:
    """Return ``(label, paragraph)`` pairs, where the label is a family name or ``unknown``."""
    paragraphs = [(UNKNOWN, sentence) for sentence in _HARD_NEGATIVES]
    versions = itertools.cycle(_VERSIONS)
    for label, family in {**families, UNKNOWN: LicenseFamily(_OTHER_LICENSES)}.items():
        for name, template in itertools.product(family.names, _GRANT_TEMPLATES):
            paragraphs.append((label, template.format(name + next(versions))))
        for passage, template in itertools.product(family.passages, _NOTICE_TEMPLATES):
            paragraphs.append((label, template.format(passage)))
    return paragraphs
