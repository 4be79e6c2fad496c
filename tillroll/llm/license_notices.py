"""Default license notices for the license scanner."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Notice:
    """A license notice's standard wording and the ``key_phrases`` in it that must match word for word.

    If no key phrases are given, the entire wording must match.
    """

    label: str
    wording: str
    key_phrases: tuple[str, ...] = ()


# Phrases that identify a license family wherever they appear in a document.
FAMILY_PHRASES = (
    Notice("cc-by", "cc by"),
    Notice("gpl", "general public license"),
    Notice("reserved", "all rights reserved"),
)

_GNU_HEADER = (
    "free software: you can redistribute it and/or modify it under the terms of the {} "
    "as published by the Free Software Foundation, either version {} of the License"
)
_GNU_LICENSES = (
    ("gpl-2.0", "GNU General Public License", "2"),
    ("gpl-3.0", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License", "3"),
    ("agpl-3.0", "GNU Affero General Public License", "3"),
)
_CREATIVE_COMMONS_TERMS = (
    ("nc", "NonCommercial"),
    ("nd", "NoDerivatives"),
    ("sa", "ShareAlike"),
)

# Short notices and opening sentences used to apply well-known public licenses.
NOTICES = (
    *FAMILY_PHRASES,
    *(
        Notice(label, f"{name}, version {version}")
        for label, name, version in _GNU_LICENSES
    ),
    *(
        Notice(label, _GNU_HEADER.format(name, version), (name, f"version {version}"))
        for label, name, version in _GNU_LICENSES
    ),
    Notice("cc-by", "Creative Commons Attribution"),
    *(Notice(f"cc-by-{code}", f"CC BY-{code}") for code, _ in _CREATIVE_COMMONS_TERMS),
    *(
        Notice(f"cc-by-{code}", f"Creative Commons Attribution-{term}")
        for code, term in _CREATIVE_COMMONS_TERMS
    ),
    Notice("cc0-1.0", "CC0 1.0"),
    Notice("apache-2.0", "Apache License, Version 2.0"),
    Notice("apache-2.0", "Apache License 2.0"),
    Notice("mit", "MIT License"),
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction",
        ("permission is hereby granted", "free of charge", "without restriction"),
    ),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
        ("redistribution and use", "are permitted"),
    ),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
        ("permission to use", "with or without fee", "is hereby granted"),
    ),
    Notice(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Notice(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
)
