"""Text templates for common licenses and their standard notices, keyed by SPDX identifier.

Short licenses are represented by their terms, long ones by their title and standard header. Pass more
complete or additional templates to ``scan_licenses`` if needed.
"""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""

_ZERO_CLAUSE = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted"""

_ISC = f"{_ZERO_CLAUSE}, provided that the above copyright notice and this permission notice appear in all copies."

_ZLIB = """Permission is granted to anyone to use this software for any purpose, including commercial applications,
and to alter it and redistribute it freely, subject to the following restrictions:"""

_BOOST = """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software
and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute,
execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to
whom the Software is furnished to do so, all subject to the following:"""

_PYTHON = """This LICENSE AGREEMENT is between the Python Software Foundation ("PSF"), and the Individual or
Organization ("Licensee") accessing and otherwise using this software ("Python") in source or binary form and its
associated documentation."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""

_APACHE_OPENING = """Apache License Version 2.0, January 2004 http://www.apache.org/licenses/
TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"""

_APACHE_CONTRIBUTED = """Licensed to the Apache Software Foundation (ASF) under one or more contributor license
agreements. See the NOTICE file distributed with this work for additional information regarding copyright ownership.
The ASF licenses this file to you under the Apache License, Version 2.0 (the "License"); you may not use this file
except in compliance with the License. You may obtain a copy of the License at"""

_MPL_2_0 = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at"""

_MPL_1_1 = """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you
may not use this file except in compliance with the License. You may obtain a copy of the License at"""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

_GNU_DOCUMENT_HEADER = """Permission is granted to copy, distribute and/or modify this document under the terms of the
{name}, Version {version} or any later version published by the Free Software Foundation; with no Invariant Sections,
no Front-Cover Texts, and no Back-Cover Texts."""

_GNU_LICENSES = {
    "GPL-1.0": ("GNU General Public License", "1"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
    "GFDL-1.2": ("GNU Free Documentation License", "1.2"),
    "GFDL-1.3": ("GNU Free Documentation License", "1.3"),
}

_CREATIVE_COMMONS_KINDS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
}

_NOTICES = (
    "Licensed under {}",
    "Released under {}",
    "This work is licensed under {}",
    "This project is released under {}",
    "This software is distributed under the terms of {}",
)


def _build_license_entry(
    spdx_id: str, name: str, *texts: str
) -> tuple[str, tuple[str, ...]]:
    return spdx_id, (
        f"SPDX-License-Identifier: {spdx_id}",
        *(notice.format(name) for notice in _NOTICES),
        *texts,
    )


def _build_gnu_entry(
    spdx_id: str, name: str, version: str
) -> tuple[str, tuple[str, ...]]:
    tags = (
        f"SPDX-License-Identifier: {spdx_id}-{suffix}"
        for suffix in ("only", "or-later")
    )
    header = (_GNU_DOCUMENT_HEADER if "Documentation" in name else _GNU_HEADER).format(
        name=name, version=version
    )
    return _build_license_entry(
        spdx_id,
        f"the {name}, version {version}",
        f"{name} Version {version}",
        header,
        *tags,
    )


def _build_creative_commons_entry(
    kind: str, version: str, jurisdiction: str
) -> tuple[str, tuple[str, ...]]:
    terms = "-".join(_CREATIVE_COMMONS_TERMS[term] for term in kind.split("-"))
    full_notice = f"This work is licensed under a Creative Commons {terms} {version} {jurisdiction} License"
    return _build_license_entry(
        f"CC-{kind}-{version}", f"CC {kind} {version}", full_notice
    )


# No license granted. The phrase also opens many licenses, so it applies only when no license matches.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

TEMPLATES: dict[str, tuple[str, ...]] = dict(
    [
        _build_license_entry("MIT", "the MIT License", "The MIT License", _MIT),
        _build_license_entry("ISC", "the ISC License", _ISC),
        _build_license_entry("0BSD", "the BSD Zero Clause License", _ZERO_CLAUSE),
        _build_license_entry(
            "BSD-2-Clause", "the BSD 2-Clause License", _BSD_CONDITIONS
        ),
        _build_license_entry(
            "BSD-3-Clause",
            "the BSD 3-Clause License",
            _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT,
        ),
        _build_license_entry(
            "Apache-2.0",
            "the Apache License, Version 2.0",
            _APACHE,
            _APACHE_OPENING,
            _APACHE_CONTRIBUTED,
        ),
        _build_license_entry("Zlib", "the zlib License", _ZLIB),
        _build_license_entry(
            "BSL-1.0", "the Boost Software License, Version 1.0", _BOOST
        ),
        _build_license_entry(
            "PSF-2.0", "the Python Software Foundation License Version 2", _PYTHON
        ),
        _build_license_entry(
            "EPL-1.0",
            "the Eclipse Public License v1.0",
            "Eclipse Public License - v 1.0",
        ),
        _build_license_entry(
            "EPL-2.0",
            "the Eclipse Public License v2.0",
            "Eclipse Public License - v 2.0",
        ),
        _build_license_entry(
            "MPL-1.1",
            "the Mozilla Public License 1.1",
            "Mozilla Public License Version 1.1",
            _MPL_1_1,
        ),
        _build_license_entry(
            "MPL-2.0",
            "the Mozilla Public License 2.0",
            "Mozilla Public License Version 2.0",
            _MPL_2_0,
        ),
        _build_license_entry("Unlicense", "the Unlicense", _UNLICENSE),
        _build_license_entry(
            "CC0-1.0", "CC0 1.0", "Creative Commons Legal Code CC0 1.0 Universal"
        ),
        *(
            _build_gnu_entry(spdx_id, *title)
            for spdx_id, title in _GNU_LICENSES.items()
        ),
        *(
            _build_creative_commons_entry(kind, "3.0", "Unported")
            for kind in _CREATIVE_COMMONS_KINDS
        ),
        *(
            _build_creative_commons_entry(kind, "4.0", "International")
            for kind in _CREATIVE_COMMONS_KINDS
        ),
        (ALL_RIGHTS_RESERVED, ("All rights reserved",)),
    ]
)
