"""Text templates used to train the licence classifier and confirm its predictions."""

from __future__ import annotations

from typing import NamedTuple


class LicenceTemplate(NamedTuple):
    """A licence family's names as they appear in text, and the sentences of its standard notice."""

    names: tuple[str, ...] = ()
    notices: tuple[str, ...] = ()


# The family of notices that reserve rights instead of granting them.
PROPRIETARY = "proprietary"
# Names, SPDX identifiers and notices, as published by the licence stewards.
FAMILIES = {
    "AGPL": LicenceTemplate(
        ("GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPLv3"),
        (
            "This program is free software: you can redistribute it and/or modify it under the terms of the "
            "GNU Affero General Public License as published by the Free Software Foundation",
        ),
    ),
    "Apache": LicenceTemplate(
        (
            "Apache License",
            "Apache License, Version 2.0",
            "Apache Software License",
            "Apache-2.0",
        ),
        (
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ),
    ),
    "BSD": LicenceTemplate(
        ("BSD License", "BSD-style license", "BSD-2-Clause", "BSD-3-Clause"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met",
        ),
    ),
    "CC-BY": LicenceTemplate(
        (
            "CC BY",
            "CC BY 4.0",
            "Creative Commons Attribution",
            "creativecommons.org/licenses/by",
        )
    ),
    "CC-BY-NC": LicenceTemplate(
        (
            "CC BY-NC",
            "CC BY-NC-ND",
            "CC BY-NC-SA",
            "Creative Commons Attribution-NonCommercial",
            "Creative Commons Attribution-NonCommercial-NoDerivatives",
            "Creative Commons Attribution-NonCommercial-ShareAlike",
            "creativecommons.org/licenses/by-nc",
        )
    ),
    "CC-BY-ND": LicenceTemplate(
        (
            "CC BY-ND",
            "CC BY-ND 4.0",
            "Creative Commons Attribution-NoDerivatives",
            "creativecommons.org/licenses/by-nd",
        )
    ),
    "CC-BY-SA": LicenceTemplate(
        (
            "CC BY-SA",
            "CC BY-SA 4.0",
            "Creative Commons Attribution-ShareAlike",
            "creativecommons.org/licenses/by-sa",
        )
    ),
    "GFDL": LicenceTemplate(
        ("GNU Free Documentation License", "GFDL-1.2", "GFDL-1.3"),
        (
            "Permission is granted to copy, distribute and/or modify this document under the terms of the "
            "GNU Free Documentation License",
        ),
    ),
    "GPL": LicenceTemplate(
        (
            "GNU General Public License",
            "GNU GPL",
            "GPL-2.0",
            "GPL-3.0",
            "GPLv2",
            "GPLv3",
        ),
        (
            "This program is free software: you can redistribute it and/or modify it under the terms of the "
            "GNU General Public License as published by the Free Software Foundation",
        ),
    ),
    "ISC": LicenceTemplate(
        ("ISC License",),
        (
            "SPDX-License-Identifier: ISC",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
            "fee is hereby granted",
        ),
    ),
    "LGPL": LicenceTemplate(
        (
            "GNU Lesser General Public License",
            "GNU Library General Public License",
            "GNU LGPL",
            "LGPL-2.1",
            "LGPL-3.0",
        ),
        (
            "This library is free software; you can redistribute it and/or modify it under the terms of the "
            "GNU Lesser General Public License as published by the Free Software Foundation",
            "This library is free software; you can redistribute it and/or modify it under the terms of the "
            "GNU Library General Public License as published by the Free Software Foundation",
            "This version of the GNU Lesser General Public License incorporates the terms and conditions of "
            "version 3 of the GNU General Public License",
        ),
    ),
    "MIT": LicenceTemplate(
        ("MIT License",),
        (
            "License: MIT",
            "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files",
        ),
    ),
    "MPL": LicenceTemplate(
        ("Mozilla Public License", "MPL-2.0"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "The contents of this file are subject to the Mozilla Public License Version 1.1",
        ),
    ),
    PROPRIETARY: LicenceTemplate(
        notices=(
            "All rights reserved.",
            "Proprietary and confidential.",
            "No part of this publication may be reproduced without the prior written permission of the publisher.",
        )
    ),
    "public-domain": LicenceTemplate(
        ("CC0", "CC0 1.0 Universal", "Unlicense", "Public Domain Dedication"),
        ("This is free and unencumbered software released into the public domain.",),
    ),
}

# (prefix, suffix) pairs that wrap a licence name.
SENTENCE_TEMPLATES = (
    ("", ""),
    ("Licensed under the", ""),
    ("Licensed under", "4.0"),
    ("Released under the", ""),
    ("This work is licensed under the", "version 3"),
    ("This work is licensed under a", "4.0 International License"),
    ("Distributed under the terms of the", "version 2 or any later version"),
    ("The text is available under", "3.0; additional terms may apply"),
    (
        "Use of this source code is governed by the",
        "that can be found in the LICENSE file",
    ),
    ("This project uses the", "see the file for details"),
    ("License:", ""),
    ("SPDX-License-Identifier:", ""),
)

# Hard negatives: text that resembles a notice but belongs to none of the families.
UNKNOWN_TEMPLATE = LicenceTemplate(
    (
        "Artistic License",
        "Eclipse Public License",
        "Open Font License",
        "license agreement",
        "same license",
    ),
    (
        "A professor at MIT wrote the software.",
        "The Apache server, version 2, runs on BSD and on GNU systems.",
        "The general public may use this library free of charge.",
        "You need a license to drive.",
        "All seats are reserved.",
        "All human rights are universal.",
        "Creative work deserves attribution.",
        "Send a copy by mail and cc the publisher.",
        "Mozilla released a new version to the public.",
        "The domain is public.",
    ),
)
