"""Default license notice templates for license scanning."""

from __future__ import annotations

from typing import NamedTuple

# License categories, from least to most restrictive.
TERMS = (
    "public domain",
    "permissive",
    "copyleft",
    "no derivatives",
    "non-commercial",
    "reserved",
)


class Template(NamedTuple):
    """A license notice variant. Templates in a `family` are similar; only the best match counts."""

    license: str
    family: str
    terms: str
    text: str


# SPDX identifiers with their common short notices and the opening words of the standard texts.
TEMPLATES = (
    Template("MIT", "MIT", "permissive", "Released under the MIT License."),
    Template("MIT", "MIT", "permissive", "Licensed under the MIT License."),
    Template(
        "MIT",
        "MIT",
        "permissive",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Template(
        "Apache-2.0", "Apache", "permissive", "under the Apache License, Version 2.0"
    ),
    Template(
        "BSD",
        "BSD",
        "permissive",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template(
        "ISC",
        "ISC",
        "permissive",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    Template(
        "MPL-2.0",
        "MPL",
        "copyleft",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    *(
        Template(license, "GNU", "copyleft", notice.format(name=name, version=version))
        for license, name, version in (
            ("GPL-2.0", "General", "2"),
            ("GPL-3.0", "General", "3"),
            ("LGPL-2.1", "Lesser General", "2.1"),
            ("LGPL-3.0", "Lesser General", "3"),
            ("AGPL-3.0", "Affero General", "3"),
        )
        for notice in (
            "licensed under the GNU {name} Public License, version {version}",
            "you can redistribute it and/or modify it under the terms of the GNU {name} Public "
            "License as published by the Free Software Foundation, either version {version} of the "
            "License",
        )
    ),
    *(
        Template(f"CC-{code}-4.0", "CC", terms, notice)
        for code, name, terms in (
            ("BY", "Attribution", "permissive"),
            ("BY-SA", "Attribution-ShareAlike", "copyleft"),
            ("BY-ND", "Attribution-NoDerivatives", "no derivatives"),
            ("BY-NC", "Attribution-NonCommercial", "non-commercial"),
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non-commercial"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "non-commercial"),
        )
        for notice in (
            f"Licensed under CC {code} 4.0.",
            f"Creative Commons {name} 4.0 International License",
        )
    ),
    Template("CC0-1.0", "CC0", "public domain", "CC0 1.0 Universal"),
    Template(
        "Unlicense",
        "Unlicense",
        "public domain",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template("All-Rights-Reserved", "reserved", "reserved", "All rights reserved."),
)
