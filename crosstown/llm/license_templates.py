"""License notice templates by license family: names, one-line notices and key sentences."""

TEMPLATES = {
    "Apache": (
        "Apache License, Version 2.0",
        "Licensed under the Apache License",
        "SPDX-License-Identifier: Apache-2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ),
    "MIT": (
        "MIT License",
        "Released under the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "BSD": (
        "BSD License",
        "BSD 2-Clause License",
        "BSD 3-Clause License",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Use of this source code is governed by a BSD-style license",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "ISC": (
        "ISC License",
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    "MPL": (
        "Mozilla Public License",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "GPL": (
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU General Public License, version 3",
        "Licensed under the GNU GPL",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
    ),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU Lesser General Public License, version 3",
        "Licensed under the GNU LGPL",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
        "Lesser General Public License as published by the Free Software Foundation",
    ),
    "AGPL": (
        "GNU Affero General Public License",
        "GNU Affero General Public License, version 3",
        "Licensed under the GNU AGPL",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "Affero General Public License as published by the Free Software Foundation",
    ),
    "CC-BY": (
        "CC BY 3.0",
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
        "https://creativecommons.org/licenses/by/4.0/",
    ),
    "CC-BY-SA": (
        "CC BY-SA 3.0",
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
        "https://creativecommons.org/licenses/by-sa/4.0/",
    ),
    "CC-BY-ND": (
        "CC BY-ND 3.0",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
        "https://creativecommons.org/licenses/by-nd/4.0/",
    ),
    "CC-BY-NC": (
        "CC BY-NC 3.0",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "https://creativecommons.org/licenses/by-nc/4.0/",
    ),
    "public-domain": (
        "CC0 1.0 Universal Public Domain Dedication",
        "SPDX-License-Identifier: CC0-1.0",
        "This work is dedicated to the public domain",
        "This is free and unencumbered software released into the public domain.",
    ),
    "proprietary": (
        "All rights reserved",
        "Proprietary and confidential",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
        "No part of this publication may be reproduced without the prior written permission of the publisher",
    ),
}

# Generic prefixes that can precede any license name and therefore do not identify the family.
NOTICE_PREFIXES = (
    "",
    "Licensed under",
    "Licensed under the",
    "Released under the",
    "This work is licensed under the",
    "Distributed under the terms of the",
    "Text is available under a",
    "Copyright (c) 2020 the authors.",
)

# Negative examples that share vocabulary with license notices.
HARD_NEGATIVES = (
    "He lost his driving license last year",
    "The restaurant is licensed to sell wine",
    "Researchers at MIT released a new study",
    "The Apache server runs version 2.0 of the module",
    "The museum is open to the general public",
    "A gnu is a large antelope",
    "All seats are reserved for members",
    "Human rights apply to all",
    "The film was released under another title",
    "Creative people meet on the commons",
    "The software can copy a file from any source",
    "Admission is free of charge",
    "Permission to build was granted by the council",
    "The foundation published its international program",
    "Mozilla released version 4.0 for BSD",
    "Please cc me on this confidential work",
    "The domain is not in use",
)

# Words too common to use as unigram features.
STOP_WORDS = frozenset(
    "a all an and any are as at be by c can for from in into is it may no not of on or that the this to v via was "
    "with you".split()
)
