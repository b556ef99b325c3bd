"""Licence templates used to train the classifier and to confirm its predictions."""

UNKNOWN = "unknown"

# Common notice phrases, with a placeholder for the licence name.
PHRASES = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "Distributed under the terms of {}.",
    "Content is available under {}.",
    "Use of this source code is governed by {}.",
)

# Licence names by family, substituted into PHRASES.
NAMES = {
    "MIT": ("the MIT License", "an MIT-style license"),
    "Apache": ("the Apache License, Version 2.0", "the Apache 2.0 license"),
    "BSD": (
        "the BSD 3-Clause License",
        "the BSD 2-Clause License",
        "a BSD-style license",
    ),
    "ISC": ("the ISC License",),
    "MPL": ("the Mozilla Public License 2.0", "the MPL"),
    "GPL": (
        "the GNU General Public License, version 3",
        "the GNU General Public License, version 2",
        "the GNU GPL",
        "the GPLv3",
    ),
    "LGPL": ("the GNU Lesser General Public License, version 3", "the GNU LGPL"),
    "AGPL": ("the GNU Affero General Public License, version 3", "the GNU AGPL"),
    "CC-BY": ("CC BY 4.0", "a Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA": ("CC BY-SA 4.0", "the Creative Commons Attribution-ShareAlike License"),
    "CC-BY-ND": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 License",
    ),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "public-domain": ("CC0 1.0 Universal", "the Unlicense"),
    UNKNOWN: (
        "the same license",
        "a separate agreement",
        "the Open Font License, version 1",
    ),
}

# SPDX identifiers by family.
IDENTIFIERS = {
    "MIT": ("MIT",),
    "Apache": ("Apache-2.0",),
    "BSD": ("BSD-2-Clause", "BSD-3-Clause"),
    "ISC": ("ISC",),
    "MPL": ("MPL-2.0",),
    "GPL": ("GPL-2.0", "GPL-3.0"),
    "LGPL": ("LGPL-2.1", "LGPL-3.0"),
    "AGPL": ("AGPL-3.0",),
    "CC-BY": ("CC-BY-4.0",),
    "CC-BY-SA": ("CC-BY-SA-4.0",),
    "CC-BY-ND": ("CC-BY-ND-4.0",),
    "CC-BY-NC": ("CC-BY-NC-4.0",),
    "public-domain": ("CC0-1.0", "Unlicense"),
    UNKNOWN: ("LicenseRef-Custom",),
}

_GNU_NOTICES = (
    "This program is free software: you can redistribute it and/or modify it under the terms of"
    " the GNU {}General Public License as published by the Free Software Foundation.",
    "You should have received a copy of the GNU {}General Public License along with this program.",
)

# Sentences from the licence texts and their standard headers.
SENTENCES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction.",
        "The above copyright notice and this permission notice shall be included in all copies or"
        " substantial portions of the Software.",
    ),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the"
        ' License is distributed on an "AS IS" BASIS.',
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met.",
        "Redistributions of source code must retain the above copyright notice, this list of"
        " conditions and the following disclaimer.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted.",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "GPL": tuple(notice.format("") for notice in _GNU_NOTICES),
    "LGPL": tuple(notice.format("Lesser ") for notice in _GNU_NOTICES),
    "AGPL": tuple(notice.format("Affero ") for notice in _GNU_NOTICES),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright (c) the publisher. All rights reserved.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
    # Hard negatives: prose that uses licence vocabulary without granting or reserving rights.
    UNKNOWN: (
        "A driving license is required by law in all states.",
        "She studied at MIT and later worked on the Apache web server.",
        "The general public may not enter without written permission.",
        "Human rights are not reserved for the few.",
        "Version 2.0 of the program was released last week.",
        "The software is free of charge and the source code is available.",
        "Copyright (c) the authors.",
        "The House of Commons debated creative work and attribution.",
        "The gnu is an antelope, and all seats are reserved.",
    ),
}


def get_licence_templates() -> list[tuple[str, str]]:
    """Return a ``(family, text)`` pair for every licence template."""
    notices = [
        (f, p.format(name))
        for f, names in NAMES.items()
        for name in names
        for p in PHRASES
    ]
    spdx_tags = [
        (f, f"SPDX-License-Identifier: {i}")
        for f, ids in IDENTIFIERS.items()
        for i in ids
    ]
    return (
        notices
        + spdx_tags
        + [(f, text) for f, texts in SENTENCES.items() for text in texts]
    )
