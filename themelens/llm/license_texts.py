"""Wordings of common licences and licence notices, as their publishers ask to reproduce them."""

_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
        "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
        "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
        "materials provided with the distribution.")
_GNU = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
        "the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
_GNU_TITLE = "GNU {} Version {} Copyright (C) {} Free Software Foundation, Inc."

# Whole licences, the titles of those too long to compare, and notices of several lines.
TEMPLATES = [
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions: The above copyright notice and this permission notice shall be included in all "
            "copies or substantial portions of the Software."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", _BSD + " Neither the name of the copyright holder nor the names of its contributors may be used to "
                            "endorse or promote products derived from this software without specific prior written "
                            "permission."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR "
                   "USE, REPRODUCTION, AND DISTRIBUTION"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
                "MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions 1.1. \"Contributor\" means each individual or legal "
                "entity that creates, contributes to the creation of, or owns Covered Software."),
    ("EPL-2.0", "Eclipse Public License - v 2.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC "
                "LICENSE (\"AGREEMENT\"). ANY USE, REPRODUCTION OR DISTRIBUTION OF THE PROGRAM CONSTITUTES RECIPIENT'S "
                "ACCEPTANCE OF THIS AGREEMENT."),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
                "and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, "
                "distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to "
                "permit third-parties to whom the Software is furnished to do so"),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
                  "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled "
                  "binary, for any purpose, commercial or non-commercial, and by any means."),
    ("GPL-2.0", _GNU.format("program", "General Public License", "2")),
    ("GPL-3.0", _GNU.format("program", "General Public License", "3")),
    ("LGPL-2.0", _GNU.format("library", "Library General Public License", "2")),
    ("LGPL-2.1", _GNU.format("library", "Lesser General Public License", "2.1")),
    ("LGPL-3.0", _GNU.format("program", "Lesser General Public License", "3")),
    ("AGPL-3.0", _GNU.format("program", "Affero General Public License", "3")),
    ("GPL-2.0", _GNU_TITLE.format("General Public License", "2, June 1991", "1989, 1991")),
    ("GPL-3.0", _GNU_TITLE.format("General Public License", "3, 29 June 2007", "2007")),
    ("LGPL-2.1", _GNU_TITLE.format("Lesser General Public License", "2.1, February 1999", "1991, 1999")),
    ("LGPL-3.0", _GNU_TITLE.format("Lesser General Public License", "3, 29 June 2007", "2007")),
    ("AGPL-3.0", _GNU_TITLE.format("Affero General Public License", "3, 19 November 2007", "2007")),
]


def _gnu(name: str, short: str, version: str) -> str:
    return (rf"(?:gnu )?(?:{name} licen[sc]e|{short})(?: {short})?\W*(?:version|v)?\W*{version}(?:\.0)?")


def _creative_commons(code: str, name: str) -> tuple[str, str]:
    short = code.replace("-", r"\W?")
    return f"CC-{code}-4.0", rf"(?:cc\W?{short}\W?|creative commons {name} (?:\(?cc\W?{short}\)? )?)4\.0"


# What licences are called in a sentence, as patterns in which a space stands for anything between two words.
NAMES = [
    ("MIT", r"mit(?: licen[sc]e|(?=\W*$|\W*[.,;)\n]| and\b| or\b))"),
    ("ISC", r"isc licen[sc]e"),
    ("BSD-2-Clause", r"(?:bsd 2 clause|(?:2|two) clause bsd|simplified bsd)"),
    ("BSD-3-Clause", r"(?:bsd 3 clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd)"),
    ("Apache-2.0", r"apache(?: software)?(?: licen[sc]e)?\W*(?:version|v)?\W*2(?:\.0)?"),
    ("MPL-2.0", r"(?:mozilla public licen[sc]e|mpl)\W*(?:version|v)?\W*2\.0"),
    ("AGPL-3.0", _gnu("affero general public", "agpl", "3")),
    ("LGPL-2.1", _gnu("lesser general public", "lgpl", r"2\.1")),
    ("LGPL-3.0", _gnu("lesser general public", "lgpl", "3")),
    ("LGPL-2.0", _gnu("library general public", "lgpl", "2")),
    ("GPL-2.0", _gnu("general public", "gpl", "2")),
    ("GPL-3.0", _gnu("general public", "gpl", "3")),
    ("EPL-2.0", r"(?:eclipse public licen[sc]e|epl)\W*(?:version|v)?\W*2\.0"),
    ("BSL-1.0", r"(?:boost software licen[sc]e|bsl)\W*(?:version|v)?\W*1\.0"),
    ("Unlicense", r"unlicen[sc]e"),
    ("CC0-1.0", r"(?:cc\W?0|creative commons zero)(?:\W*(?:version|v)?\W*1\.0)?"),
    _creative_commons("BY", "attribution"),
    _creative_commons("BY-SA", "attribution sharealike"),
    _creative_commons("BY-NC", "attribution noncommercial"),
    _creative_commons("BY-ND", "attribution noderiv(?:ative)?s"),
    _creative_commons("BY-NC-SA", "attribution noncommercial sharealike"),
    _creative_commons("BY-NC-ND", "attribution noncommercial noderiv(?:ative)?s"),
]
