"""Licence notice templates used to train and validate the classifier."""

from __future__ import annotations

PROPRIETARY = "proprietary"

# Common licence grant phrases, with a placeholder for the licence name.
GRANT_TEMPLATES = (
    "Licensed under {}",
    "Licensed under the {}",
    "Released under the {}",
    "This work is licensed under a {}",
    "This software is distributed under the terms of the {}",
    "The text is available under the {}",
    "Use of this source code is governed by the {}",
    "License: {}",
)
SPDX_TAG = "SPDX-License-Identifier: {}"

# Licence names and aliases by family.
NAMES = {
    "MIT": ("MIT License", "Expat License"),
    "Apache": ("Apache License", "Apache License, Version 2.0", "Apache 2.0 License"),
    "BSD": (
        "BSD License",
        "BSD 3-Clause License",
        "2-Clause BSD License",
        "BSD-style license",
    ),
    "GPL": ("GNU General Public License", "GNU GPL", "GPL", "GPLv2", "GPLv3"),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "LGPL",
    ),
    "AGPL": ("GNU Affero General Public License", "GNU AGPL", "AGPLv3"),
    "MPL": ("Mozilla Public License", "MPL 2.0"),
    "CC-BY": (
        "CC BY 4.0",
        "CC BY 3.0",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "CC-BY-ND": ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
    ),
    "public-domain": ("CC0", "Creative Commons Zero", "Unlicense"),
}

# SPDX licence identifiers by family.
SPDX_IDS = {
    "MIT": ("MIT",),
    "Apache": ("Apache-2.0",),
    "BSD": ("BSD-2-Clause", "BSD-3-Clause"),
    "GPL": ("GPL-2.0", "GPL-3.0"),
    "LGPL": ("LGPL-2.1", "LGPL-3.0"),
    "AGPL": ("AGPL-3.0",),
    "MPL": ("MPL-2.0",),
    "CC-BY": ("CC-BY-4.0",),
    "CC-BY-SA": ("CC-BY-SA-4.0",),
    "CC-BY-ND": ("CC-BY-ND-4.0",),
    "CC-BY-NC": ("CC-BY-NC-4.0",),
    "public-domain": ("CC0-1.0", "Unlicense"),
}

# Opening passages of the licence texts and their standard headers.
PASSAGES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
    ),
    "Apache": (
        "You may not use this file except in compliance with the License. You may obtain a copy"
        " of the License at",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    "GPL": (
        "You can redistribute it and/or modify it under the terms of the GNU General Public"
        " License as published by the Free Software Foundation",
    ),
    "LGPL": (
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public"
        " License as published by the Free Software Foundation",
    ),
    "AGPL": (
        "You can redistribute it and/or modify it under the terms of the GNU Affero General Public"
        " License as published by the Free Software Foundation",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "This work is dedicated to the public domain",
    ),
    PROPRIETARY: (
        "All rights reserved",
        "Proprietary and confidential",
        "No part of this publication may be reproduced without prior written permission",
    ),
}

# Common notice suffixes that do not affect the licence family.
VERSION_SUFFIXES = (
    "version 2",
    "version 3",
    "Version 2.0",
    "3.0",
    "4.0",
    "4.0 International",
    "or later",
)

# Licences outside the families above.
OTHER_NAMES = (
    "Eclipse Public License",
    "European Union Public License",
    "Common Development and Distribution License",
    "Boost Software License",
    "Artistic License",
    "Open Database License",
    "GNU Free Documentation License",
    "SIL Open Font License",
)

# Sentences that share vocabulary with licence notices but do not grant a licence.
HARD_NEGATIVES = (
    "The driver lost a license under the new rules of the state",
    "The album was released under the name of the band",
    "Doctors are licensed by the board of the state",
    "This work is about the rights of the general public",
    "All seats are reserved for the public",
    "The study was done at MIT under the terms of a grant",
    "Version 2.0 of the Apache server is available for BSD and GNU systems",
    "The source of this text is in the files of the foundation",
    "Permission to use the commons is granted free of charge",
    "Mozilla released a new version of this software",
)


def templates() -> list[tuple[str, str]]:
    """Return all ``(licence family, notice text)`` pairs."""
    grant_notices = [
        (family, grant.format(name))
        for family, names in NAMES.items()
        for name in dict.fromkeys([*names, *SPDX_IDS[family]])
        for grant in GRANT_TEMPLATES
    ]
    spdx_notices = [
        (family, SPDX_TAG.format(tag))
        for family, tags in SPDX_IDS.items()
        for tag in tags
    ]
    passages = [(family, text) for family, texts in PASSAGES.items() for text in texts]
    return grant_notices + spdx_notices + passages
