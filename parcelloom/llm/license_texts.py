"""Templates of well-known licences, used to train the licence classifier."""

from typing import NamedTuple

UNKNOWN = "unknown"


class Template(NamedTuple):
    """A licence notice or paragraph. `license` is an SPDX ID where the text implies one."""

    family: str
    license: str | None
    text: str


# Format strings for common licence notices; the placeholder is the licence name.
NOTICE_FORMS = (
    "Licensed under {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "Distributed under the terms of the {}.",
    "The content is available under a {}.",
    "License: {}",
)

# Common licence names, keyed by family and SPDX ID.
_LICENSE_NAMES = {
    "MIT": {"MIT": ("MIT License", "MIT Licence")},
    "ISC": {"ISC": ("ISC License",)},
    "BSD": {
        "BSD": ("BSD License", "BSD-style license"),
        "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
        "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    },
    "Apache": {"Apache-2.0": ("Apache License, Version 2.0", "Apache 2.0 License")},
    "MPL": {"MPL-2.0": ("Mozilla Public License, v. 2.0", "MPL 2.0")},
    "GPL": {
        "GPL": ("GNU General Public License", "GNU GPL"),
        "GPL-2.0": ("GNU General Public License, version 2", "GPLv2"),
        "GPL-3.0": ("GNU General Public License, version 3", "GPLv3"),
    },
    "LGPL": {
        "LGPL": ("GNU Lesser General Public License", "GNU LGPL"),
        "LGPL-2.1": ("GNU Lesser General Public License, version 2.1",),
        "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPLv3"),
    },
    "AGPL": {"AGPL-3.0": ("GNU Affero General Public License", "AGPLv3")},
    "Public domain": {
        "CC0-1.0": ("CC0 1.0 Universal", "Creative Commons Zero"),
        "Unlicense": ("Unlicense",),
    },
}

# Maps Creative Commons element codes to (family, full name).
_CREATIVE_COMMONS_VARIANTS = {
    "BY": ("CC-BY", "Attribution"),
    "BY-SA": ("CC-BY-SA", "Attribution-ShareAlike"),
    "BY-ND": ("CC-BY-ND", "Attribution-NoDerivatives"),
    "BY-NC": ("CC-BY-NC", "Attribution-NonCommercial"),
    "BY-NC-SA": ("CC-BY-NC", "Attribution-NonCommercial-ShareAlike"),
    "BY-NC-ND": ("CC-BY-NC", "Attribution-NonCommercial-NoDerivatives"),
}

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {}General Public License as published by the Free Software Foundation"
)

# Opening excerpts from licence texts and their standard notices.
_PARAGRAPH_TEMPLATES = (
    Template(
        "MIT",
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    Template(
        "ISC",
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    Template(
        "BSD",
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template(
        "Apache",
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
    ),
    Template(
        "MPL",
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    Template("GPL", "GPL", _GNU_NOTICE.format("")),
    Template("LGPL", "LGPL", _GNU_NOTICE.format("Lesser ")),
    Template("AGPL", "AGPL-3.0", _GNU_NOTICE.format("Affero ")),
    Template(
        "Public domain",
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template(
        "Public domain", "Public domain", "This work is dedicated to the public domain."
    ),
    Template("Public domain", "Public domain", "This work is in the public domain."),
    Template("Proprietary", "Proprietary", "All rights reserved."),
    Template("Proprietary", "Proprietary", "Tous droits réservés."),
    Template("Proprietary", "Proprietary", "Alle Rechte vorbehalten."),
    Template("Proprietary", "Proprietary", "Todos los derechos reservados."),
)


def _list_named_licenses() -> list[tuple[str, str, tuple[str, ...]]]:
    licenses = [
        (family, *entry)
        for family, entries in _LICENSE_NAMES.items()
        for entry in entries.items()
    ]
    return licenses + [
        (
            family,
            f"CC-{code}-{version}.0",
            (f"CC {code} {version}.0", f"Creative Commons {name} {version}.0"),
        )
        for code, (family, name) in _CREATIVE_COMMONS_VARIANTS.items()
        for version in (3, 4)
    ]


TEMPLATES = _PARAGRAPH_TEMPLATES + tuple(
    Template(family, spdx, text)
    for family, spdx, names in _list_named_licenses()
    for text in (
        f"SPDX-License-Identifier: {spdx}",
        *(form.format(name) for name in names for form in NOTICE_FORMS),
    )
)

# Generic notice templates with the licence name omitted.
UNKNOWN_TEMPLATES = tuple(
    Template(UNKNOWN, None, text)
    for text in (
        "Licensed under",
        "Released under the License",
        "Distributed under the terms of the License",
        "Available under a License",
        "SPDX-License-Identifier",
    )
)

# Format strings for generating names of unknown licences.
UNKNOWN_NAME_FORMS = (
    "{} License",
    "{} Public License",
    "{} License, Version 2.0",
    "{} General License, version 3",
    "{} Community Licence 1.0",
)

# Synthetic sentences that share vocabulary with licence notices but do not grant a licence.
HARD_NEGATIVES = (
    "She finally got her driving license and is now licensed to drive a van.",
    "The restaurant is licensed, and all tables are reserved for the evening.",
    "The prisoner was released under the terms of an amnesty.",
    "Version 2.0 was released to the general public, and version 3 is under way.",
    "He studied at MIT and wrote a book about the Apache and their rights.",
    "The gnu is widely distributed under the trees of the savanna.",
    "Permission to use the hall is granted free of charge to any person.",
    "The House of Commons debated creative work in the public sector.",
    "This software is available in source and binary forms from our own domain.",
    "The content of this file is subject to change without notice.",
)
