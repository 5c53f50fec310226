"""Wordings by which texts state their licence.

Each licence has its usual names, the passages that no other licence has, and
the rest of its text or notice.  Names are patterns over lower-case words with
one blank between them, so `2.0` is written `2 0`.
"""

from __future__ import annotations

from dataclasses import dataclass

_VERSION = "(?:version |v |v)?"
_PUBLISHED = "as published by the Free Software Foundation"


@dataclass(frozen=True)
class Licence:
    """A licence: identifier, names spelled out for readers, patterns of names, telling passages, further text."""

    name: str
    titles: tuple[str, ...]
    patterns: tuple[str, ...]
    passages: tuple[str, ...] = ()
    rest: str = ""


def _gnu(name: str, title: str, short: str, version: str) -> Licence:
    number = version.replace(".", " ") if "." in version else rf"{version}(?: 0)?(?! [1-9]\b)"
    other = "(?<!affero )(?<!lesser )" if short == "GPL" else ""
    published = r"(?: as published by the free software foundation)?(?: either)? "
    return Licence(
        name,
        (f"GNU {title}, version {version}", f"GNU {short} v{version}", f"{short}-{version}"),
        (f"{other}{title.lower()}{published}{_VERSION}{number}", f"{short.lower()} ?{_VERSION}{number}"),
        rest=f"it under the terms of the GNU {title} {_PUBLISHED}, either version {version} of the License, or (at your option) any later version.",
    )


def _creative_commons(name: str, title: str, short: str) -> Licence:
    return Licence(
        name,
        (f"Creative Commons {title} 4.0 International", f"CC {short} 4.0"),
        (f"creative commons {title.lower().replace('-', ' ')} 4 0", f"cc {short.lower().replace('-', ' ')} 4 0"),
    )


_BSD_CONDITIONS = (
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution. "
    "This software is provided by the copyright holders and contributors \"as is\" and any express or implied warranties are disclaimed."
)

LICENCES = (
    _gnu("AGPL-3.0", "Affero General Public License", "AGPL", "3"),
    Licence(
        "Apache-2.0",
        ("Apache License, Version 2.0", "Apache-2.0"),
        (rf"apache (?:software )?(?:licen[cs]e )?{_VERSION}2(?: 0)?(?! [1-9]\b)",),
        rest="you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    Licence(
        "BSD-2-Clause",
        ("BSD 2-Clause License", "Simplified BSD License"),
        ("bsd 2 clause", "2 clause bsd", "simplified bsd", "freebsd licen[cs]e"),
        ("Redistribution and use in source and binary forms, with or without modification, are permitted",),
        _BSD_CONDITIONS,
    ),
    Licence(
        "BSD-3-Clause",
        ("BSD 3-Clause License", "New BSD License", "Modified BSD License"),
        ("bsd 3 clause", "3 clause bsd", "(?:new|modified|revised) bsd"),
        ("may be used to endorse or promote products derived from this software without specific prior written permission",),
        "Neither the name of the copyright holder nor the names of its contributors",
    ),
    Licence(
        "BSL-1.0",
        ("Boost Software License, Version 1.0", "BSL-1.0"),
        (f"boost software licen[cs]e(?: {_VERSION}1 0)?", "bsl 1 0"),
        ("Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software",),
        "and accompanying documentation covered by this license to use, reproduce, display, distribute, execute, and transmit the Software",
    ),
    _creative_commons("CC-BY-4.0", "Attribution", "BY"),
    _creative_commons("CC-BY-NC-4.0", "Attribution-NonCommercial", "BY-NC"),
    _creative_commons("CC-BY-SA-4.0", "Attribution-ShareAlike", "BY-SA"),
    Licence("CC0-1.0", ("CC0 1.0 Universal", "CC0-1.0"), ("cc0(?: 1 0)?",)),
    _gnu("GPL-2.0", "General Public License", "GPL", "2"),
    _gnu("GPL-3.0", "General Public License", "GPL", "3"),
    Licence(
        "ISC",
        ("ISC License",),
        ("isc licen[cs]e",),
        ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",),
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    _gnu("LGPL-2.1", "Lesser General Public License", "LGPL", "2.1"),
    _gnu("LGPL-3.0", "Lesser General Public License", "LGPL", "3"),
    Licence(
        "MIT",
        ("MIT License", "Expat License"),
        ("mit licen[cs]e", "expat licen[cs]e"),
        ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software",),
        "and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights "
        "to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software "
        "is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all "
        "copies or substantial portions of the Software.",
    ),
    Licence(
        "MPL-2.0",
        ("Mozilla Public License, v. 2.0", "MPL-2.0"),
        (rf"mozilla public licen[cs]e {_VERSION}2(?: 0)?(?! [1-9]\b)", rf"mpl ?{_VERSION}2(?: 0)?(?! [1-9]\b)"),
        rest="This Source Code Form is subject to the terms of the Mozilla Public License. If a copy of the MPL was not distributed with this file",
    ),
    Licence("Unlicense", ("The Unlicense",), ("unlicense",), ("This is free and unencumbered software released into the public domain",)),
    Licence(
        "Zlib",
        ("zlib License",),
        ("zlib(?: libpng)? licen[cs]e",),
        ("Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely",),
    ),
    Licence("all-rights-reserved", (), (), ("All rights reserved",)),
)
