"""Templates for common licence notices, headers and text excerpts."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence statement to match. Templates that share a ``wording`` differ by only a few words."""

    license: str
    wording: str
    text: str


# Short licence notices, keyed by SPDX identifier where one exists.
_NOTICES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "CC0-1.0": ["CC0 1.0 Universal", "creativecommons.org/publicdomain/zero/1.0"],
    "GFDL": ["GNU Free Documentation License"],
    "GPL-2.0": [
        "GNU General Public License, version 2",
        "GNU General Public License v2",
    ],
    "GPL-3.0": [
        "GNU General Public License, version 3",
        "GNU General Public License v3",
    ],
    "ISC": ["under the ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "MIT": ["under the MIT License", "terms of the MIT License"],
    "MPL-2.0": [
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License, Version 2.0",
    ],
}

# Distinctive paragraphs from licence texts and their standard file headers.
_PARAGRAPHS = {
    "Apache-2.0": """Unless required by applicable law or agreed to in writing, software distributed
        under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF
        ANY KIND, either express or implied. See the License for the specific language governing
        permissions and limitations under the License.""",
    "BSD": """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: 1. Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer.""",
    "BSD-3-Clause": """nor the names of its contributors may be used to endorse or promote products
        derived from this software without specific prior written permission.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone
        is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
        source code form or as a compiled binary, for any purpose, commercial or non-commercial, and
        by any means.""",
}

# The standard GNU file header, and the name and version to substitute for each licence.
_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the
    GNU {} Public License as published by the Free Software Foundation, either version {} of the
    License, or (at your option) any later version."""
_GNU_LICENSES = {
    "AGPL-3.0": ("Affero General", "3"),
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
}

# Abbreviations and full names of the six Creative Commons licences, and their common versions.
_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
_COMMONS_VERSIONS = ("3.0", "4.0")

TEMPLATES = (
    LicenseTemplate("All-Rights-Reserved", "notice", "All rights reserved."),
    *(
        LicenseTemplate(name, "notice", text)
        for name, texts in _NOTICES.items()
        for text in texts
    ),
    *(
        LicenseTemplate(name, "SPDX tag", f"SPDX-License-Identifier: {name}")
        for name in _NOTICES
    ),
    *(
        LicenseTemplate(name, f"{name} text", text)
        for name, text in _PARAGRAPHS.items()
    ),
    *(
        LicenseTemplate(name, "GNU header", _GNU_HEADER.format(*format_args))
        for name, format_args in _GNU_LICENSES.items()
    ),
    *(
        LicenseTemplate(f"CC-{short_name}-{version}", "notice", f"{name} {version}")
        for short_name, full_name in _COMMONS_TERMS.items()
        for version in _COMMONS_VERSIONS
        for name in (
            f"CC {short_name}",
            f"Creative Commons {full_name}",
            f"creativecommons.org/licenses/{short_name}",
        )
    ),
)
