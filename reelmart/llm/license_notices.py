"""Names and standard notices for each licence family, and synthetic training examples generated from them."""

from collections.abc import Iterator, Sequence
from random import Random
from typing import NamedTuple

NO_LICENSE, UNKNOWN = "none", "unknown"


class LicenseFamily(NamedTuple):
    names: list[str]
    notices: list[str]


def _make_gnu_family(name: str, abbrev: str) -> LicenseFamily:
    return LicenseFamily(
        [
            name,
            f"{name}, version 3",
            f"{name} v2 or later",
            f"GNU {abbrev}",
            f"{abbrev}-3.0",
            f"{abbrev}v2",
            f"{abbrev}v3",
        ],
        [
            f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
            "published by the Free Software Foundation, either version 3 of the License, or any later version.",
            f"You should have received a copy of the {name} along with this program.",
            f"SPDX-License-Identifier: {abbrev}-2.0-only",
        ],
    )


def _make_creative_commons_family(*variants: tuple[str, str]) -> LicenseFamily:
    names = [
        name
        for code, title in variants
        for name in (f"CC {code}", f"Creative Commons {title}")
    ]
    return LicenseFamily(
        [
            name + version
            for name in names
            for version in ("", " 4.0", " 3.0 Unported License", " 4.0 International")
        ],
        [
            f"https://creativecommons.org/licenses/{code.lower()}/4.0/"
            for code, _ in variants
        ],
    )


LICENSE_FAMILIES = {
    "apache": LicenseFamily(
        [
            "Apache License",
            "Apache License, Version 2.0",
            "Apache-2.0",
            "Apache Software License",
        ],
        [
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
            "compliance with the License.",
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ],
    ),
    "mit": LicenseFamily(
        ["MIT License", "MIT License (MIT)", "Expat License"],
        [
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction.',
            "SPDX-License-Identifier: MIT",
            "License: MIT",
            "Licensed under MIT.",
            "MIT licensed.",
        ],
    ),
    "bsd": LicenseFamily(
        [
            "BSD License",
            "BSD-3-Clause",
            "BSD 2-Clause License",
            "BSD-style license",
            "New BSD License",
        ],
        [
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met:"
        ],
    ),
    "isc": LicenseFamily(
        ["ISC License"],
        [
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted.",
            "SPDX-License-Identifier: ISC",
        ],
    ),
    "gpl": _make_gnu_family("GNU General Public License", "GPL"),
    "lgpl": _make_gnu_family("GNU Lesser General Public License", "LGPL"),
    "agpl": _make_gnu_family("GNU Affero General Public License", "AGPL"),
    "mpl": LicenseFamily(
        ["Mozilla Public License", "Mozilla Public License, version 2.0", "MPL-2.0"],
        [
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
        ],
    ),
    "cc-by": _make_creative_commons_family(("BY", "Attribution")),
    "cc-by-sa": _make_creative_commons_family(("BY-SA", "Attribution-ShareAlike")),
    "cc-by-nd": _make_creative_commons_family(("BY-ND", "Attribution-NoDerivatives")),
    "cc-by-nc": _make_creative_commons_family(
        ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ),
    "public-domain": LicenseFamily(
        ["CC0", "CC0 1.0 Universal", "Creative Commons Zero", "Unlicense"],
        [
            "This is free and unencumbered software released into the public domain.",
            "This work is dedicated to the public domain.",
            "This work is in the public domain.",
        ],
    ),
    "proprietary": LicenseFamily(
        [],
        [
            "All rights reserved.",
            "Tous droits réservés.",
            "Alle Rechte vorbehalten.",
            "Todos los derechos reservados.",
            "Proprietary and confidential. Unauthorized copying of this file is strictly prohibited.",
            "No part of this publication may be reproduced without the prior written permission of the publisher.",
        ],
    ),
}

_NOTICE_TEMPLATES = [
    "Licensed under the {}.",
    "Licensed under {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "This project is distributed under the terms of the {}; see the LICENSE file for details.",
    "Content is available under {} unless otherwise noted.",
    "Use of this source code is governed by a {} that can be found in the LICENSE file.",
    "License: {}",
    "({})",
    "Image: own work, {}.",
    "SPDX-License-Identifier: {}",
    "Lizenziert unter {}.",
    "Distribué sous licence {}.",
    "Publicado bajo licencia {}.",
]
_OTHER_LICENSE_TEMPLATES = [
    "{} License",
    "{} Public License, version 1.0",
    "{} Community License 2.0",
    "{} Software License Agreement",
]
_NEGATIVE_EXAMPLES = [
    "She renewed her driving license at the town hall last week.",
    "The restaurant is licensed to serve wine until midnight.",
    "He studied physics at MIT and later worked in the public sector.",
    "The Apache web server was restarted after version 2.0 was released.",
    "All seats are reserved, and the general public has no access.",
    "The declaration sets out the rights of all people.",
    "A herd of gnu crossed the river under the bridge.",
    "The album was released under a new name.",
    "This work is a study of creative writing in the House of Commons.",
    "You may use this software to copy a file from one source to another.",
    "The engine has 250 cc and is made by hand in Raleigh, NC.",
    "Permission to land was granted under the following conditions.",
    "A fishing license is available free of charge; see the terms for details.",
    "Mozilla published a new version of its browser for BSD.",
]
# Hard negatives: everyday permits that are called licences but say nothing about a text's usage rights.
_PERMIT_TYPES = [
    "driving",
    "hunting",
    "marriage",
    "export",
    "liquor",
    "taxi",
    "medical",
    "banking",
]
_PERMIT_TEMPLATES = [
    "The court suspended his {} license for a year.",
    "They applied for the {} license in spring.",
    "Her {} license expired before the trip.",
    "The council revoked the {} license, and the firm closed.",
]


def templates() -> Iterator[tuple[str, str]]:
    """Yield the (family, template) pairs used to confirm a prediction, in both US and British spelling."""
    for family, (names, notices) in LICENSE_FAMILIES.items():
        yield from sorted(
            {
                (family, spelling_fn(text))
                for text in names + notices
                for spelling_fn in (str, _to_british_spelling)
            }
        )


def generate_labelled_paragraphs(
    per_family: int, background: Sequence[str] = (), seed: int = 0
) -> list[tuple[str, str]]:
    """Generate (label, paragraph) rows: augmented notices, notices for fictitious licences, and negative examples."""
    rng = Random(seed)
    filler_texts = [*_NEGATIVE_EXAMPLES, *background]

    def generate_name() -> str:
        return "".join(
            rng.choice("bdfgklmnprstvz") + rng.choice("aeiou") for _ in range(4)
        ).title()

    def generate_statement(label: str) -> str:
        if label == NO_LICENSE:
            return rng.choice(
                [
                    *_NEGATIVE_EXAMPLES,
                    f"Copyright {rng.randint(1990, 2030)} {generate_name()}.",
                ]
            )
        names, notices = LICENSE_FAMILIES.get(label) or LicenseFamily(
            [rng.choice(_OTHER_LICENSE_TEMPLATES).format(generate_name())], []
        )
        if names and not (notices and rng.random() < 0.3):
            return rng.choice(_NOTICE_TEMPLATES).format(rng.choice(names))
        return rng.choice(notices)

    def generate_paragraph(label: str) -> str:
        words = generate_statement(label).split()
        parts = [
            " ".join(word for word in words if len(words) < 20 or rng.random() > 0.05)
        ]
        if rng.random() < 0.25:
            rights_suffix = " All rights reserved." * (
                label != NO_LICENSE and rng.random() < 0.3
            )
            parts.insert(
                0,
                f"Copyright (c) {rng.randint(1990, 2030)} {generate_name()}.{rights_suffix}",
            )
        if rng.random() < 0.3:
            parts.insert(rng.choice([0, len(parts)]), rng.choice(filler_texts))
        return rng.choice([str, str, str, _to_british_spelling])(" ".join(parts))

    labels = [*LICENSE_FAMILIES, UNKNOWN, UNKNOWN, NO_LICENSE, NO_LICENSE]
    examples = [
        (label, generate_paragraph(label))
        for label in labels
        for _ in range(per_family)
    ]
    permit_texts = [
        template.format(permit_type)
        for template in _PERMIT_TEMPLATES
        for permit_type in _PERMIT_TYPES
    ]
    negatives = [
        *background,
        *permit_texts,
        *(generate_name() for _ in range(2 * per_family)),
    ]
    return examples + [(NO_LICENSE, text) for text in negatives]


def _to_british_spelling(text: str) -> str:
    return (
        text.replace("icense ", "icence ")
        .replace("icense.", "icence.")
        .replace("icense,", "icence,")
    )
