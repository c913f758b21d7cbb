"""Licence statements that the scan looks for, as label and text."""

_COMMON: tuple[tuple[str, str], ...] = (
    ("apache", "Licensed under the Apache License, Version 2.0"),
    (
        "apache",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
        "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License.",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer. Redistributions in binary form must "
        "reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution.",
    ),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related rights to this work"),
    ("gpl", "This work is licensed under the GNU General Public License, version 2"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY "
        "WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("mit", "Released under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all "
        "copies or substantial portions of the Software.",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
)

# Creative Commons licences: label, elements as in addresses, and their names since version 4.0 and before.
_CREATIVE_COMMONS = (
    ("cc-by", "by", ("Attribution",)),
    ("cc-by-sa", "by-sa", ("Attribution-ShareAlike", "Attribution-Share Alike")),
    ("cc-by-nc", "by-nc", ("Attribution-NonCommercial", "Attribution-Non-Commercial")),
    ("cc-by-nd", "by-nd", ("Attribution-NoDerivatives", "Attribution-NoDerivs", "Attribution-No Derivative Works")),
    (
        "cc-by-nc-sa", "by-nc-sa",
        ("Attribution-NonCommercial-ShareAlike", "Attribution-Noncommercial-Share Alike", "Attribution-Non-Commercial-Share Alike"),
    ),
    (
        "cc-by-nc-nd", "by-nc-nd",
        (
            "Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs",
            "Attribution-Noncommercial-No Derivative Works", "Attribution-Non-Commercial-No Derivatives",
        ),
    ),
)
_VERSIONS = ("4.0 International", "3.0 Unported", "2.5 Generic", "2.0 Generic")


def _creative_commons() -> list[tuple[str, str]]:
    found = []
    for label, elements, names in _CREATIVE_COMMONS:
        short = f"CC BY{elements[2:].upper()}"
        texts = [f"creativecommons.org/licenses/{elements}"]
        for name in names:
            texts += [f"This work is licensed under a Creative Commons {name} {v} License" for v in _VERSIONS]
            texts += [f"Creative Commons {name} {v[:3]}" for v in _VERSIONS]
            texts.append(f"Creative Commons {name} License")
        for version in _VERSIONS:
            texts += [f"Licensed under {short} {version[:3]}", f"{short} {version[:3]}"]
        found += [(label, text) for text in texts]
    return found


# Licences that are named in one of the usual sentences: label and names. A name is long enough
# that the words before its last ones, which may be missing in a text, still tell the licence.
_NAMED = (
    ("agpl", ("GNU Affero General Public License",)),
    ("apache", ("Apache License 2.0", "Apache 2.0 License")),
    ("artistic", ("Artistic License 2.0",)),
    ("boost", ("Boost Software License, Version 1.0", "Boost Software License")),
    ("bsd", ("BSD License", "BSD 2-Clause License", "BSD 3-Clause License", "BSD-style license")),
    ("cc0", ("CC0 1.0 Universal", "Creative Commons CC0 1.0 Universal License")),
    ("cddl", ("Common Development and Distribution License",)),
    ("epl", ("Eclipse Public License", "Eclipse Public License v2.0", "Eclipse Public License 2.0")),
    ("eupl", ("European Union Public Licence v. 1.2", "EUPL")),
    ("gfdl", ("GNU Free Documentation License",)),
    ("gpl", ("GNU General Public License",)),
    ("isc", ("ISC License",)),
    ("lgpl", ("GNU Lesser General Public License", "GNU Library General Public License")),
    ("mit", ("MIT License",)),
    ("mpl", ("Mozilla Public License 2.0", "Mozilla Public License, version 2.0")),
    ("ms-pl", ("Microsoft Public License",)),
    ("odbl", ("Open Database License", "Open Data Commons Open Database License")),
    ("ofl", ("SIL Open Font License, Version 1.1", "SIL Open Font License")),
    ("unlicense", ("Unlicense",)),
    ("wtfpl", ("Do What The Fuck You Want To Public License",)),
    ("zlib", ("zlib License", "zlib/libpng License")),
)
_SENTENCES = ("Licensed under the {}", "Released under the {}", "Distributed under the {}", "terms of the {}")

_IDENTIFIERS = (
    ("agpl", "AGPL-3.0"), ("apache", "Apache-2.0"), ("artistic", "Artistic-2.0"), ("boost", "BSL-1.0"),
    ("bsd", "BSD-2-Clause"), ("bsd", "BSD-3-Clause"), ("cc0", "CC0-1.0"), ("cddl", "CDDL-1.0"), ("epl", "EPL-1.0"),
    ("epl", "EPL-2.0"), ("eupl", "EUPL-1.2"), ("gpl", "GPL-2.0"), ("gpl", "GPL-3.0"), ("isc", "ISC"), ("lgpl", "LGPL-2.1"),
    ("lgpl", "LGPL-3.0"), ("mit", "MIT"), ("mpl", "MPL-2.0"), ("ofl", "OFL-1.1"), ("unlicense", "Unlicense"),
    ("wtfpl", "WTFPL"), ("zlib", "Zlib"),
)

_GNU = (
    "This {} is free software{} you can redistribute it and/or modify it under the terms of the GNU {} as published by "
    "the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)

_NOTICES = (
    ("agpl", _GNU.format("program", ":", "Affero General Public License", "3")),
    ("lgpl", _GNU.format("library", ";", "Lesser General Public License", "2.1")),
    ("lgpl", _GNU.format("program", ":", "Lesser General Public License", "3")),
    ("lgpl", _GNU.format("library", ";", "Library General Public License", "2")),
    (
        "boost",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
        "and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, "
        "distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit "
        "third-parties to whom the Software is furnished to do so",
    ),
    (
        "cddl",
        "The contents of this file are subject to the terms of the Common Development and Distribution License (the "
        "\"License\"). You may not use this file except in compliance with the License.",
    ),
    (
        "epl",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html",
    ),
    (
        "epl",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    ),
    (
        "gfdl",
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
        "Documentation License, Version 1.3 or any later version published by the Free Software Foundation",
    ),
    (
        "ofl",
        "This Font Software is licensed under the SIL Open Font License, Version 1.1. This license is copied below, and "
        "is also available with a FAQ at",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, "
        "for any purpose, commercial or non-commercial, and by any means.",
    ),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    (
        "zlib",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
        "held liable for any damages arising from the use of this software. Permission is granted to anyone to use this "
        "software for any purpose, including commercial applications, and to alter it and redistribute it freely, "
        "subject to the following restrictions",
    ),
)

TEMPLATES: tuple[tuple[str, str], ...] = (
    *_COMMON,
    *_creative_commons(),
    *((label, sentence.format(name)) for label, names in _NAMED for name in names for sentence in _SENTENCES),
    *((label, f"SPDX-License-Identifier: {name}") for label, name in _IDENTIFIERS),
    *_NOTICES,
)
