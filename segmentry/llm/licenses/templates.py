"""The default templates for licence scanning."""

from __future__ import annotations

import re
from dataclasses import dataclass

from segmentry.errors import InvalidOptionError
from segmentry.llm.licenses.words import tokenize_template


@dataclass(frozen=True)
class LicenseTemplate:
    """The text of a licence notice and its label. Square brackets mark key phrases, which a match must contain.

    An ``exact`` template matches only where all its words appear consecutively.
    """

    label: str
    text: str
    exact: bool = False

    def __post_init__(self) -> None:
        if not self.key_phrases or not all(self.key_phrases):
            raise InvalidOptionError(
                f"The template for {self.label} needs a key phrase, and words in each."
            )

    @property
    def words(self) -> list[str]:
        """All words of the template, in order."""
        return tokenize_template(self.text)

    @property
    def key_phrases(self) -> list[list[str]]:
        """The words of each key phrase."""
        return [
            tokenize_template(phrase)
            for phrase in (
                [self.text] if self.exact else re.findall(r"\[(.*?)\]", self.text)
            )
        ]


# Names of the common licence families.
NAME_TEMPLATES = (
    LicenseTemplate("gpl", "GNU General Public License", exact=True),
    LicenseTemplate("apache", "Apache License", exact=True),
    LicenseTemplate("cc-by", "CC BY", exact=True),
    LicenseTemplate("mit", "MIT License", exact=True),
)

# Standard notices and the opening words of licence texts.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "agpl", "under the terms of the [GNU Affero General Public License]"
    ),
    LicenseTemplate("all-rights-reserved", "[All rights reserved]"),
    LicenseTemplate("apache-2.0", "Licensed under the [Apache License], Version [2.0]"),
    LicenseTemplate("apache-2.0", "[SPDX-License-Identifier: Apache-2.0]"),
    LicenseTemplate(
        "bsd",
        "[Redistribution and use] in [source and binary forms], with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    LicenseTemplate("cc-by", "licensed under a [Creative Commons Attribution]"),
    LicenseTemplate("cc-by-nc", "[CC BY-NC]"),
    LicenseTemplate("cc-by-nc", "Creative Commons [Attribution-NonCommercial]"),
    LicenseTemplate("cc-by-nd", "[CC BY-ND]"),
    LicenseTemplate("cc-by-nd", "Creative Commons [Attribution-NoDerivatives]"),
    LicenseTemplate("cc-by-sa", "[CC BY-SA]"),
    LicenseTemplate("cc-by-sa", "Creative Commons [Attribution-ShareAlike]"),
    LicenseTemplate("cc0", "[CC0 1.0] Universal"),
    LicenseTemplate("gfdl", "under the terms of the [GNU Free Documentation License]"),
    LicenseTemplate(
        "gpl-2.0", "licensed under the [GNU General Public License], [version 2]"
    ),
    LicenseTemplate(
        "gpl-2.0",
        "[GNU General Public License] as published by the Free Software Foundation; either [version 2]",
    ),
    LicenseTemplate("gpl-2.0", "[SPDX-License-Identifier: GPL-2.0]"),
    LicenseTemplate(
        "gpl-3.0", "licensed under the [GNU General Public License], [version 3]"
    ),
    LicenseTemplate(
        "gpl-3.0",
        "[GNU General Public License] as published by the Free Software Foundation, either [version 3]",
    ),
    LicenseTemplate("gpl-3.0", "[SPDX-License-Identifier: GPL-3.0]"),
    LicenseTemplate(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose [with or without fee] is "
        "hereby granted",
    ),
    LicenseTemplate(
        "lgpl", "under the terms of the [GNU Lesser General Public License]"
    ),
    LicenseTemplate(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and "
        "[associated documentation files]",
    ),
    LicenseTemplate("mit", "[SPDX-License-Identifier: MIT]"),
    LicenseTemplate(
        "mpl-2.0", "subject to the terms of the [Mozilla Public License], v. [2.0]"
    ),
    LicenseTemplate(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
)
