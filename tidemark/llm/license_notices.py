"""Notice templates for common licenses, used by `tidemark.llm.licenses`."""

from __future__ import annotations

from typing import NamedTuple


class Notice(NamedTuple):
    """A notice template that declares `license`. Licenses in the same `family` have similar notices.

    `required` is a part of the text that must match in full, such as the version.
    """

    license: str
    family: str
    text: str
    required: str = ""


# GNU licenses with their names and published versions, and Creative Commons licenses with their elements.
_GNU_LICENSES = [
    ("GPL", "GNU General Public License", ["1", "2", "3"]),
    ("LGPL", "GNU Library General Public License", ["2"]),
    ("LGPL", "GNU Lesser General Public License", ["2.1", "3"]),
    ("AGPL", "GNU Affero General Public License", ["3"]),
]
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Standard license wording and common one-line declarations. License names are SPDX identifiers.
_BSD_OPENING = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met"
)
_BSD_CONDITIONS = (
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution"
)
_BSD_ENDORSEMENT = (
    "nor the names of its contributors may be used to endorse or promote products derived from this software "
    "without specific prior written permission"
)
_TEXT_NOTICES = [
    Notice("MIT", "MIT", "under the MIT License"),
    Notice(
        "MIT",
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
    ),
    Notice("Apache-2.0", "Apache", "under the Apache License, Version 2.0"),
    Notice("Apache-2.0", "Apache", "under the Apache 2.0 License"),
    Notice(
        "Apache-2.0",
        "Apache",
        "Apache License Version 2.0, January 2004",
        "Version 2.0",
    ),
    Notice(
        "MPL-2.0", "MPL", "subject to the terms of the Mozilla Public License, v. 2.0"
    ),
    Notice("EPL-2.0", "EPL", "under the terms of the Eclipse Public License 2.0"),
    Notice("BSD-2-Clause", "BSD", _BSD_OPENING),
    Notice("BSD-2-Clause", "BSD", f"{_BSD_OPENING}: {_BSD_CONDITIONS}"),
    Notice("BSD-3-Clause", "BSD", _BSD_ENDORSEMENT),
    Notice(
        "BSD-3-Clause",
        "BSD",
        f"{_BSD_OPENING}: {_BSD_CONDITIONS}. Neither the name of {_BSD_ENDORSEMENT}",
    ),
    Notice(
        "ISC",
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    Notice(
        "Unlicense",
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Notice("CC0-1.0", "CC0", "CC0 1.0 Universal"),
    Notice("LicenseRef-All-Rights-Reserved", "Reserved", "All rights reserved"),
    *(
        Notice(f"{abbreviation}-{float(version)}", "GNU", *wording)
        for abbreviation, name, versions in _GNU_LICENSES
        for version in versions
        for wording in (
            (f"{abbreviation}v{version}", ""),
            (f"{name}, version {version}", f"version {version}"),
            (
                f"{name} as published by the Free Software Foundation, either version {version}",
                f"version {version}",
            ),
        )
    ),
    *(
        Notice(f"CC-{abbreviation}-{version}", "CC", wording)
        for abbreviation, name in _CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
        for wording in (
            f"CC {abbreviation} {version}",
            f"Creative Commons {name} {version}",
        )
    ),
]

# A license can also be declared by its SPDX tag.
NOTICES = _TEXT_NOTICES + [
    Notice(
        license, family, f"SPDX-License-Identifier: {license}", f"Identifier: {license}"
    )
    for license, family in dict.fromkeys(notice[:2] for notice in _TEXT_NOTICES)
]
