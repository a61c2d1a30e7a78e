"""Public license texts and notice templates, keyed by SPDX identifier."""

from __future__ import annotations

# Aliases used to refer to each license in a notice.
LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": [
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 License",
    ],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License"],
    "GPL-2.0": [
        "the GNU General Public License, version 2",
        "the GNU General Public License v2.0",
        "the GPLv2",
    ],
    "GPL-3.0": [
        "the GNU General Public License, version 3",
        "the GNU General Public License v3.0",
        "the GPLv3",
    ],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "MPL-2.0": [
        "the Mozilla Public License, Version 2.0",
        "the Mozilla Public License 2.0",
    ],
    "CC0-1.0": ["CC0 1.0"],
    "Unlicense": ["the Unlicense"],
}

# Creative Commons license codes and their full names.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Phrases that precede the license name in a notice.
NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
)

_BSD_TWO_CLAUSES = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
    of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

_BSD_THIRD_CLAUSE = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission."""

_GNU_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as
    published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
    version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even
    the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."""

# The grant text for short licenses and the standard file header for long ones.
LICENSE_TEXTS = {
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.""",
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "Apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
        required by applicable law or agreed to in writing, software distributed under the License is distributed on
        an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
        the specific language governing permissions and limitations under the License.""",
    "BSD-2-Clause": _BSD_TWO_CLAUSES,
    "BSD-3-Clause": _BSD_TWO_CLAUSES + _BSD_THIRD_CLAUSE,
    "GPL-2.0": _GNU_HEADER.format(name="General Public License", version="2"),
    "GPL-3.0": _GNU_HEADER.format(name="General Public License", version="3"),
    "LGPL-2.1": _GNU_HEADER.format(name="Lesser General Public License", version="2.1"),
    "LGPL-3.0": _GNU_HEADER.format(name="Lesser General Public License", version="3"),
    "AGPL-3.0": _GNU_HEADER.format(name="Affero General Public License", version="3"),
    "MPL-2.0": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "Unlicense": """
        This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
        for any purpose, commercial or non-commercial, and by any means.""",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}


def standard_templates() -> list[tuple[str, str]]:
    """Return (SPDX id, text) pairs for the license texts, all prefix and alias combinations, and the SPDX tags."""
    names = LICENSE_NAMES | {
        f"CC-{code}-4.0": [f"CC {code} 4.0", f"a Creative Commons {conditions} 4.0"]
        for code, conditions in CREATIVE_COMMONS.items()
    }
    notices = [
        (spdx, f"{prefix} {name}")
        for spdx, aliases in names.items()
        for name in aliases
        for prefix in NOTICE_PREFIXES
    ]
    return [
        *LICENSE_TEXTS.items(),
        *notices,
        *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in names),
    ]
