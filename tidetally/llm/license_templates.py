"""Text templates for common license notices, as (SPDX identifier or label, text) pairs."""

from __future__ import annotations

PROPRIETARY = "Proprietary"

# GNU licenses as (identifier, name, version).
_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.0", "GNU Library General Public License", "2"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)
# Creative Commons licenses as (short name, full name, version).
_CREATIVE_COMMONS = tuple(
    (short, full, version)
    for version, no_derivatives in (("3.0", "NoDerivs"), ("4.0", "NoDerivatives"))
    for short, full in (
        ("BY", "Attribution"),
        ("BY-SA", "Attribution-ShareAlike"),
        ("BY-ND", f"Attribution-{no_derivatives}"),
        ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", f"Attribution-NonCommercial-{no_derivatives}"),
    )
)

# License names as they appear in one-line notices.
LICENSE_NAMES = (
    ("MIT", "the MIT License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("ISC", "the ISC License"),
    ("MPL-2.0", "the Mozilla Public License 2.0"),
    ("BSL-1.0", "the Boost Software License, Version 1.0"),
    *(
        (license_id, f"the {name}, version {version}")
        for license_id, name, version in _GNU_LICENSES
    ),
    *(
        (f"CC-{short}-{version}", f"CC {short} {version}")
        for short, _, version in _CREATIVE_COMMONS
    ),
    ("CC0-1.0", "CC0 1.0"),
)

# The BSD license preamble and conditions, without the copyright holder's name.
_BSD_OPENING = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met:"
)
_BSD_CONDITIONS = (
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution.",
    "Neither the name of nor the names of its contributors may be used to endorse or promote products derived "
    "from this software without specific prior written permission.",
)


def _build_bsd_text(num_clauses: int, bullet: str) -> str:
    conditions = (
        f"{bullet.format(number)} {text}"
        for number, text in enumerate(_BSD_CONDITIONS[:num_clauses], 1)
    )
    return " ".join([_BSD_OPENING, *conditions])


# Key passages from the license texts or their standard headers.
PASSAGES = (
    (PROPRIETARY, "All rights reserved"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
    ),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    ("BSD-2-Clause", _BSD_OPENING),
    (
        "BSD-3-Clause",
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission",
    ),
    *(
        (f"BSD-{clauses}-Clause", _build_bsd_text(clauses, bullet))
        for clauses in (2, 3)
        for bullet in ("*", "{}.")
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "EPL-2.0",
        "the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    ),
    *(
        (
            license_id,
            f"you can redistribute it and/or modify it under the terms of the {name} as "
            f"published by the Free Software Foundation, either version {version} of the License",
        )
        for license_id, name, version in _GNU_LICENSES
    ),
    *(
        (f"CC-{short}-{version}", f"{name} {version}")
        for short, full, version in _CREATIVE_COMMONS
        for name in (f"CC {short}", f"Creative Commons {full}")
    ),
    ("CC0-1.0", "CC0 1.0 Universal"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

TEMPLATES = (
    *((license_id, f"under {name}") for license_id, name in LICENSE_NAMES),
    *(
        (license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id, _ in LICENSE_NAMES
    ),
    *PASSAGES,
)
