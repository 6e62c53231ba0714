"""The default licence templates: short notices, and the paragraphs that identify a licence."""

# Phrases that precede the licence name in a one-sentence notice.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
    "This project is licensed under",
)

# Licence names as they appear in notices, keyed by SPDX identifier.
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "ISC": ["the ISC License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
}

# The conditions that a Creative Commons licence can add to attribution.
_CC_CONDITIONS = {
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
    "NC": "NonCommercial",
    "NC-SA": "NonCommercial-ShareAlike",
    "NC-ND": "NonCommercial-NoDerivatives",
}

# Excerpts from the licence texts and their standard file headers.
_LICENSE_PARAGRAPHS = {
    "All-Rights-Reserved": "All rights reserved.",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at""",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without
        modification, are permitted provided that the following conditions are met:""",
    "BSD-3-Clause": """Neither the name of the copyright holder nor the names of its contributors
        may be used to endorse or promote products derived from this software without specific
        prior written permission.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at""",
    "GPL-2.0": """This program is free software; you can redistribute it and/or modify it under the
        terms of the GNU General Public License as published by the Free Software Foundation;
        either version 2 of the License, or (at your option) any later version.""",
    "GPL-3.0": """This program is free software: you can redistribute it and/or modify it under the
        terms of the GNU General Public License as published by the Free Software Foundation,
        either version 3 of the License, or (at your option) any later version.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}


def default_templates() -> list[tuple[str, str]]:
    """Return the default (licence id, template text) pairs."""
    names_by_id = _LICENSE_NAMES | {
        f"CC-BY-{code}-4.0": [
            f"CC BY-{code} 4.0",
            f"a Creative Commons Attribution-{full_name} 4.0 International License",
        ]
        for code, full_name in _CC_CONDITIONS.items()
    }
    notices = [
        (license_id, f"{prefix} {name}")
        for license_id, names in names_by_id.items()
        for name in names
        for prefix in _NOTICE_PREFIXES
    ]
    tags = [
        (license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in names_by_id
    ]
    return [*notices, *tags, *_LICENSE_PARAGRAPHS.items()]
