"""Names and standard notices of public licenses, used to train the license scanner."""

# Templates for license declarations.
PHRASES = (
    "Licensed under {}.",
    "This work is licensed under the {}.",
    "Released under the {}.",
    "This file is distributed under the terms of the {}.",
    "Content is available under {} unless otherwise noted.",
    "Use of this source code is governed by the {}.",
    "SPDX-License-Identifier: {}",
)

# Creative Commons license versions and restrictions.
CC_VERSIONS = ("2.0", "3.0", "4.0")
CC_TERMS = {"NC": "NonCommercial", "ND": "NoDerivatives", "SA": "ShareAlike"}

# Names and aliases for each license family.
NAMES = {
    "AGPL": ("GNU Affero General Public License", "AGPL-3.0", "AGPLv3"),
    "Apache": ("Apache License, Version 2.0", "Apache License", "Apache-2.0"),
    "BSD": ("BSD License", "BSD-style license", "BSD-2-Clause", "BSD-3-Clause"),
    "CC-BY": (
        "Creative Commons Attribution 4.0 International License",
        *(f"CC BY {version}" for version in CC_VERSIONS),
    ),
    **{
        f"CC-BY-{term}": (
            f"Creative Commons Attribution-{full_name}",
            f"CC BY-{term}",
            *(f"CC BY-{term} {version}" for version in CC_VERSIONS),
        )
        for term, full_name in CC_TERMS.items()
    },
    "GPL": (
        "GNU General Public License, version 3",
        "GNU General Public License",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ),
    "ISC": ("ISC License",),
    "LGPL": ("GNU Lesser General Public License", "LGPL-2.1", "LGPL-3.0"),
    "MIT": ("MIT License",),
    "MPL": ("Mozilla Public License, v. 2.0", "Mozilla Public License", "MPL-2.0"),
    "proprietary": (),
    "public-domain": ("CC0 1.0 Universal", "CC0-1.0", "Unlicense"),
}

# Excerpts from each family's license text or standard header.
NOTICES = {
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation",
    ),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        "SPDX-License-Identifier: ISC",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        "SPDX-License-Identifier: MIT",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one",
    ),
    "proprietary": (
        "All rights reserved.",
        "No part of this publication may be reproduced without prior written permission.",
        "Alle Rechte vorbehalten.",
        "Todos los derechos reservados.",
        "Tous droits réservés.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
    ),
}
