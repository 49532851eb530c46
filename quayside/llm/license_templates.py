"""Text templates for detecting common licenses, keyed by SPDX identifier."""

from __future__ import annotations

# License names used in one-line notices, in addition to the SPDX identifiers.
_LICENSE_NAMES = {
    "AGPL-3.0": ("the GNU Affero General Public License, version 3",),
    "Apache-2.0": ("the Apache License, Version 2.0",),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "GPL-2.0": ("the GNU General Public License, version 2",),
    "GPL-3.0": ("the GNU General Public License, version 3",),
    "ISC": ("the ISC License",),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "MIT": ("the MIT License",),
    "MPL-2.0": ("the Mozilla Public License, v. 2.0",),
}

# Common one-line notice formats, filled in with a license name.
_NOTICE_FORMATS = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
)

# Standard headers and grants, as published by the license stewards.
_GNU_HEADER = """\
This program is free software: you can redistribute it and/or modify it under the terms of the
GNU {kind} Public License as published by the Free Software Foundation, either version {version} of
the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the
GNU {kind} Public License for more details."""

_APACHE_HEADER = """\
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express
or implied. See the License for the specific language governing permissions and limitations under
the License."""

_BSD_GRANT = """\
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_ISC_GRANT = """\
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies."""

_MIT_GRANT = """\
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software."""

_MOZILLA_HEADER = """\
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

HEADERS = {
    "AGPL-3.0": _GNU_HEADER.format(kind="Affero General", version="3"),
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD_GRANT,
    "BSD-3-Clause": _BSD_GRANT + _BSD_THIRD_CLAUSE,
    "GPL-2.0": _GNU_HEADER.format(kind="General", version="2"),
    "GPL-3.0": _GNU_HEADER.format(kind="General", version="3"),
    "ISC": _ISC_GRANT,
    "LGPL-2.1": _GNU_HEADER.format(kind="Lesser General", version="2.1"),
    "LGPL-3.0": _GNU_HEADER.format(kind="Lesser General", version="3"),
    "MIT": _MIT_GRANT,
    "MPL-2.0": _MOZILLA_HEADER,
}

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

TEMPLATES = (
    *HEADERS.items(),
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in _LICENSE_NAMES),
    *(
        (spdx, notice_format.format(name))
        for spdx, names in _LICENSE_NAMES.items()
        for name in names
        for notice_format in _NOTICE_FORMATS
    ),
    (RIGHTS_RESERVED, "All rights reserved."),
)
