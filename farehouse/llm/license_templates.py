"""Common names and standard notice texts for the licenses that the license scan detects."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

UNKNOWN = "unknown"
PROPRIETARY = "proprietary"


class License(NamedTuple):
    """A license definition. ``identifier`` is the SPDX identifier, or the ``family`` if the text gives no version."""

    family: str
    identifier: str
    names: Sequence[str] = ()
    notices: Sequence[str] = ()


def _build_gnu_licenses(family: str, title: str, *versions: str) -> list[License]:
    grant = f"you can redistribute it and/or modify it under the terms of the {title} as published by the Free Software"
    licenses = [
        License(family, family, [title, f"GNU {family}"], [f"{grant} Foundation"])
    ]
    for version in versions:
        short_version = version.removesuffix(".0")
        names = [
            f"{title}, version {short_version}",
            f"{title} v{version}",
            f"{family}-{version}",
            f"{family}v{short_version}",
        ]
        notice = f"{grant} Foundation, either version {short_version} of the License, or (at your option) any later version."
        licenses.append(License(family, f"{family}-{version}", names, [notice]))
    return licenses


def _build_creative_commons_licenses(family: str, terms: str) -> list[License]:
    title = f"Creative Commons {terms}"
    licenses = [License(family, family, [f"{title} License"])]
    for version in ("2.0", "3.0", "4.0"):
        url = f"creativecommons.org/licenses/{family.removeprefix('CC-').lower()}/{version}"
        licenses.append(
            License(
                family,
                f"{family}-{version}",
                [f"{title} {version}", f"{family} {version}", url],
            )
        )
    return licenses


LICENSES = (
    License(
        "MIT",
        "MIT",
        ["MIT License", "MIT Licence"],
        [
            "SPDX-License-Identifier: MIT",
            "License: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
            ' associated documentation files (the "Software"), to deal in the Software without restriction',
        ],
    ),
    License("Apache", "Apache", ["Apache License", "Apache Software License"]),
    License(
        "Apache",
        "Apache-2.0",
        [
            "Apache License, Version 2.0",
            "Apache License 2.0",
            "Apache-2.0",
            "apache.org/licenses/LICENSE-2.0",
        ],
        [
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
            " compliance with the License."
        ],
    ),
    License(
        "BSD",
        "BSD",
        ["BSD License", "BSD-style license"],
        [
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
            " that the following conditions are met"
        ],
    ),
    License("BSD", "BSD-2-Clause", ["BSD 2-Clause", "Simplified BSD License"]),
    License("BSD", "BSD-3-Clause", ["BSD 3-Clause", "New BSD License"]),
    License(
        "ISC",
        "ISC",
        ["ISC License"],
        [
            "SPDX-License-Identifier: ISC",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
            " hereby granted",
        ],
    ),
    *_build_gnu_licenses("GPL", "GNU General Public License", "2.0", "3.0"),
    *_build_gnu_licenses("LGPL", "GNU Lesser General Public License", "2.1", "3.0"),
    *_build_gnu_licenses("AGPL", "GNU Affero General Public License", "3.0"),
    License("GFDL", "GFDL", ["GNU Free Documentation License", "GNU FDL", "GFDL"]),
    License("MPL", "MPL", ["Mozilla Public License"]),
    License(
        "MPL",
        "MPL-2.0",
        ["Mozilla Public License 2.0", "MPL-2.0"],
        [
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
        ],
    ),
    License("EPL", "EPL", ["Eclipse Public License"]),
    License("EPL", "EPL-2.0", ["Eclipse Public License 2.0", "EPL-2.0"]),
    *_build_creative_commons_licenses("CC-BY", "Attribution"),
    *_build_creative_commons_licenses("CC-BY-SA", "Attribution-ShareAlike"),
    *_build_creative_commons_licenses("CC-BY-ND", "Attribution-NoDerivatives"),
    *_build_creative_commons_licenses("CC-BY-NC", "Attribution-NonCommercial"),
    *_build_creative_commons_licenses(
        "CC-BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    *_build_creative_commons_licenses(
        "CC-BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    License(
        "public-domain",
        "CC0-1.0",
        ["CC0", "CC0 1.0 Universal", "Creative Commons Zero"],
    ),
    License(
        "public-domain",
        "Unlicense",
        ["Unlicense"],
        ["This is free and unencumbered software released into the public domain."],
    ),
    License(
        "public-domain",
        "public-domain",
        notices=["This work is dedicated to the public domain."],
    ),
    License(
        PROPRIETARY,
        PROPRIETARY,
        notices=[
            "All rights reserved.",
            "Alle Rechte vorbehalten.",
            "Tous droits réservés.",
            "Todos los derechos reservados.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        ],
    ),
)

# Common notice templates, each with a placeholder for the license name.
NOTICE_TEMPLATES = (
    "{}",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under a {}.",
    "Text is available under the {}; additional terms may apply.",
    "Copyright (c) the authors. Distributed under the terms of the {}; see the LICENSE file for details.",
)

# Examples of the unknown class: licenses not in LICENSES, and hard negatives that only resemble license text.
OTHER_LICENSE_NAMES = (
    "Artistic License 2.0",
    "Boost Software License, Version 1.0",
    "European Union Public License",
    "Open Government Licence v3.0",
    "Microsoft Public License",
    "Open Font License, version 1.1",
    "End User License Agreement",
    "same terms as the original",
)
HARD_NEGATIVES = (
    "You need a valid driving license to rent a car.",
    "The museum is open to the general public and free of charge.",
    "All seats are reserved, and members have equal rights.",
    "The Apache web server was updated to version 2.0 or 3.0.",
    "They studied software design at MIT and took a creative writing course.",
    "Permission was granted to watch the eclipse from the House of Commons.",
)
