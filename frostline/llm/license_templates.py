"""Text templates for detecting common licenses by their short names and standard notices."""

from typing import NamedTuple


class Template(NamedTuple):
    """One variant of a license notice. `license` is the SPDX identifier where one exists."""

    license: str
    terms: str
    text: str


# Ordered from least to most restrictive.
TERMS = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "reserved",
)


def _gnu_notices(name: str, version: str) -> tuple[str, ...]:
    return (
        f"GNU {name} Public License, version {version}",
        f"GNU {name} Public License v{version}",
        f"you can redistribute it and/or modify it under the terms of the GNU {name} Public "
        f"License as published by the Free Software Foundation, either version {version} of the "
        "License, or (at your option) any later version",
    )


def _creative_commons_notices(short_name: str, name: str) -> tuple[str, ...]:
    return f"CC {short_name} 4.0", f"Creative Commons {name} 4.0"


_NOTICE_TEXTS = {
    ("CC0-1.0", "public_domain"): ("CC0 1.0 Universal", "under CC0 1.0"),
    ("Unlicense", "public_domain"): (
        "This is free and unencumbered software released into the public domain",
    ),
    ("MIT", "permissive"): (
        "under the MIT License",
        "under the terms of the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    ("Apache-2.0", "permissive"): (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy "
        "of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("BSD", "permissive"): (
        "BSD 2-Clause License",
        "BSD 3-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    ("ISC", "permissive"): (
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    ("CC-BY-4.0", "permissive"): _creative_commons_notices("BY", "Attribution"),
    ("MPL-2.0", "copyleft"): (
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
    ),
    ("GPL-2.0", "copyleft"): _gnu_notices("General", "2"),
    ("GPL-3.0", "copyleft"): _gnu_notices("General", "3"),
    ("LGPL-2.1", "copyleft"): _gnu_notices("Lesser General", "2.1"),
    ("LGPL-3.0", "copyleft"): _gnu_notices("Lesser General", "3"),
    ("AGPL-3.0", "copyleft"): _gnu_notices("Affero General", "3"),
    ("CC-BY-SA-4.0", "copyleft"): _creative_commons_notices(
        "BY-SA", "Attribution-ShareAlike"
    ),
    ("CC-BY-ND-4.0", "no_derivatives"): _creative_commons_notices(
        "BY-ND", "Attribution-NoDerivatives"
    ),
    ("CC-BY-NC-4.0", "non_commercial"): _creative_commons_notices(
        "BY-NC", "Attribution-NonCommercial"
    ),
    ("CC-BY-NC-SA-4.0", "non_commercial"): _creative_commons_notices(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    ("CC-BY-NC-ND-4.0", "non_commercial"): _creative_commons_notices(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    ("All-Rights-Reserved", "reserved"): (
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
    ),
}

COMMON_LICENSES = tuple(
    Template(name, terms, text)
    for (name, terms), texts in _NOTICE_TEXTS.items()
    for text in texts
)
