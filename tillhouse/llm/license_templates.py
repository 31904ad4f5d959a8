"""Notice templates for common licenses, labelled with their SPDX identifiers."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice template. A match must include the identifying keywords in `naming`."""

    license: str
    text: str
    naming: str = ""


# Aliases used for each license in one-line notices.
LICENSE_NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPL-3", "AGPLv3"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache-2.0"),
    "BSD-2-Clause": ("BSD 2-Clause", "2-Clause BSD"),
    "BSD-3-Clause": ("BSD 3-Clause", "3-Clause BSD"),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    "CC-BY-NC-ND-4.0": (
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",
    ),
    "CC-BY-NC-SA-4.0": (
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
    ),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    "CC0-1.0": ("CC0 1.0",),
    "GPL-2.0": ("GNU General Public License, version 2", "GPL-2", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GPL-3", "GPLv3"),
    "ISC": ("ISC License",),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPL-3", "LGPLv3"),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License 2.0", "MPL-2.0"),
}

# Standard notice and grant text for each license.
APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer. 2.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

GNU = """This program is free software: you can redistribute it and/or modify it under the terms of
the GNU {kind} Public License as published by the Free Software Foundation, either version {version}
of the License, or (at your option) any later version."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

UNLICENSE = "This is free and unencumbered software released into the public domain."


def _make_gnu_template(license: str, kind: str, version: int) -> LicenseTemplate:
    return LicenseTemplate(
        license, GNU.format(kind=kind, version=version), f"GNU {kind} {version}"
    )


def _make_notice_template(license: str, name: str) -> LicenseTemplate:
    keywords = name.lower().replace("version", "")
    return LicenseTemplate(license, f"under {name}", keywords)


TEMPLATES = (
    _make_gnu_template("AGPL-3.0", "Affero General", 3),
    LicenseTemplate("Apache-2.0", APACHE, "Apache 2.0"),
    LicenseTemplate("BSD-2-Clause", BSD),
    LicenseTemplate("BSD-3-Clause", f"{BSD} {BSD_THIRD_CLAUSE}", "endorse promote"),
    _make_gnu_template("GPL-2.0", "General", 2),
    _make_gnu_template("GPL-3.0", "General", 3),
    LicenseTemplate("ISC", ISC),
    _make_gnu_template("LGPL-3.0", "Lesser General", 3),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    LicenseTemplate("MIT", MIT),
    LicenseTemplate("MPL-2.0", MPL, "Mozilla 2.0"),
    LicenseTemplate("Unlicense", UNLICENSE, "unencumbered"),
    *(
        _make_notice_template(license, name)
        for license, names in LICENSE_NAMES.items()
        for name in names
    ),
    *(
        LicenseTemplate(name, f"SPDX-License-Identifier: {name}", f"SPDX {name}")
        for name in LICENSE_NAMES
    ),
)
