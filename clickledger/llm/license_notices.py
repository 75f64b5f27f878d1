"""Default license names and standard notices for license detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Reference text for the license `label`. A match must contain every key phrase."""

    name: str
    label: str
    text: str
    key_phrases: tuple[str, ...]


def exact_phrase_template(label: str, text: str) -> LicenseTemplate:
    """Create a template that requires an exact phrase match."""
    return LicenseTemplate(text, label, text, (text,))


LICENSE_NAMES = (
    exact_phrase_template("mit", "mit license"),
    exact_phrase_template("apache", "apache license"),
    exact_phrase_template("gpl", "general public license"),
)

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the {} License as published by the Free Software Foundation"
)
_GNU_LICENSES = {
    "gpl": "GNU General Public",
    "lgpl": "GNU Lesser General Public",
    "agpl": "GNU Affero General Public",
}
# Creative Commons license codes mapped to their full names.
_CREATIVE_COMMONS_TERMS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")
_SPDX_FAMILIES = (
    "mit",
    "apache",
    "gpl",
    "lgpl",
    "agpl",
    "bsd",
    "mpl",
    "isc",
    "cc0",
    "unlicense",
)

# Opening sentences of the public licenses and their recommended file headers.
_NOTICES = (
    LicenseTemplate(
        "mit notice",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software",
        ("is hereby granted, free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "apache notice",
        "apache",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
        "except in compliance with the License. You may obtain a copy of the License at",
        ("Apache", "except in compliance"),
    ),
    LicenseTemplate(
        "bsd notice",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "isc notice",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
        ("with or without fee is hereby granted",),
    ),
    LicenseTemplate(
        "mpl notice",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License",),
    ),
    LicenseTemplate(
        "unlicense notice",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered", "public domain"),
    ),
    *(
        LicenseTemplate(f"{label} notice", label, _GNU_NOTICE.format(name), (name,))
        for label, name in _GNU_LICENSES.items()
    ),
)

DEFAULT_TEMPLATES = (
    *LICENSE_NAMES,
    *_NOTICES,
    *(
        exact_phrase_template(f"cc-{code}", f"{name} {version}")
        for code, terms in _CREATIVE_COMMONS_TERMS.items()
        for name in (f"CC {code}", f"Creative Commons {terms}")
        for version in _CREATIVE_COMMONS_VERSIONS
    ),
    *(
        exact_phrase_template(family, f"SPDX-License-Identifier: {family}")
        for family in _SPDX_FAMILIES
    ),
    exact_phrase_template("cc0", "CC0 1.0"),
    exact_phrase_template("all-rights-reserved", "All rights reserved"),
)
