"""Templates for standard license notices."""

from typing import NamedTuple

from recoloom.operators.arrays import ship_module_with_tasks

ship_module_with_tasks(__name__)

# Permitted-use categories. "reserved" grants no rights; the rest are ordered from least to most restrictive.
USE_CATEGORIES = (
    "reserved",
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "no_derivatives",
    "noncommercial",
)


class LicenseTemplate(NamedTuple):
    """A notice text of at least three words, with its license identifier and category from :data:`USE_CATEGORIES`."""

    license: str
    use: str
    text: str


CREATIVE_COMMONS = {
    "BY": ("Attribution", "permissive"),
    "BY-SA": ("Attribution-ShareAlike", "copyleft"),
    "BY-ND": ("Attribution-NoDerivatives", "no_derivatives"),
    "BY-NC": ("Attribution-NonCommercial", "noncommercial"),
    "BY-NC-SA": ("Attribution-NonCommercial-ShareAlike", "noncommercial"),
    "BY-NC-ND": ("Attribution-NonCommercial-NoDerivatives", "noncommercial"),
}
GNU = (
    ("GPL-2.0", "GNU General Public License", "2", "copyleft"),
    ("GPL-3.0", "GNU General Public License", "3", "copyleft"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "weak_copyleft"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", "weak_copyleft"),
    ("AGPL-3.0", "GNU Affero General Public License", "3", "copyleft"),
)
GNU_NOTICE_FORMATS = (
    "{name}, version {version}",
    "{name} v{version}",
    "is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the "
    "Free Software Foundation, either version {version} of the License",
)
BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
    "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)

NOTICE_TEMPLATES = (
    LicenseTemplate("All-Rights-Reserved", "reserved", "All rights reserved"),
    LicenseTemplate("CC0-1.0", "public_domain", "CC0 1.0 Universal"),
    LicenseTemplate(
        "Unlicense",
        "public_domain",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate("MIT", "permissive", "under the MIT License"),
    LicenseTemplate("MIT", "permissive", "terms of the MIT License"),
    LicenseTemplate(
        "MIT",
        "permissive",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so",
    ),
    LicenseTemplate(
        "ISC",
        "permissive",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    LicenseTemplate("BSD-2-Clause", "permissive", BSD_CONDITIONS),
    LicenseTemplate(
        "BSD-3-Clause",
        "permissive",
        f"{BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its contributors may be used "
        "to endorse or promote products derived from this software without specific prior written permission.",
    ),
    LicenseTemplate("Apache-2.0", "permissive", "Apache License, Version 2.0"),
    LicenseTemplate("Apache-2.0", "permissive", "Apache License 2.0"),
    LicenseTemplate("MPL-2.0", "weak_copyleft", "Mozilla Public License, v. 2.0"),
    LicenseTemplate("MPL-2.0", "weak_copyleft", "Mozilla Public License Version 2.0"),
    *(
        LicenseTemplate(
            license_id, use, notice_format.format(name=name, version=version)
        )
        for license_id, name, version, use in GNU
        for notice_format in GNU_NOTICE_FORMATS
    ),
    *(
        LicenseTemplate(f"CC-{terms}-{version}", use, f"{name} {version}")
        for terms, (full_name, use) in CREATIVE_COMMONS.items()
        for name in (f"CC {terms}", f"Creative Commons {full_name}")
        for version in ("3.0", "4.0")
    ),
)
# Source files declare licenses by SPDX identifier. The Creative Commons identifiers already match the templates above.
SPDX_IDENTIFIERS = {
    template.license: template.use
    for template in NOTICE_TEMPLATES[1:]
    if not template.license.startswith("CC-")
}
TEMPLATES = (
    *NOTICE_TEMPLATES,
    *(
        LicenseTemplate(name, use, f"SPDX-License-Identifier: {name}")
        for name, use in SPDX_IDENTIFIERS.items()
    ),
)
