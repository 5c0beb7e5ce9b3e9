"""Texts of common license notices, without the holder's name and year."""

_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

#: (license, notice): long notices as files carry them, then one-line statements.
NOTICES = [
    ("MIT", f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
{_WARRANTY}"""),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", f"""{_BSD} Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""),
    ("GPL-3.0-or-later", """This program is free software: you can redistribute it and/or modify it under the terms of the
GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
option) any later version."""),
    ("GPL-2.0-or-later", """This program is free software; you can redistribute it and/or modify it under the terms of the
GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your
option) any later version."""),
    ("LGPL-3.0-or-later", """This program is free software: you can redistribute it and/or modify it under the terms of the
GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at
your option) any later version."""),
    ("LGPL-2.1-or-later", """This program is free software; you can redistribute it and/or modify it under the terms of the
GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at
your option) any later version."""),
    ("LGPL-2.0-or-later", """This program is free software; you can redistribute it and/or modify it under the terms of the
GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License, or (at
your option) any later version."""),
    ("AGPL-3.0-or-later", """This program is free software: you can redistribute it and/or modify it under the terms of the
GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at
your option) any later version."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]

_V2, _V21, _V3 = (rf"\b(?:version |v ?){v}\b" for v in ("2(?! 1)", "2 1", "3"))
_GPL, _LGPL, _AGPL = (rf"\bgnu {kind}general public license\b" for kind in ("", "lesser ", "affero "))
#: By license, patterns of its name and version in lower-case words with single blanks.
NAMES = {
    "MIT": [r"\bmit\b"],
    "Apache-2.0": [r"\bapache (?:software )?license (?:version )?(?:v ?)?2\b"],
    "GPL-3.0-or-later": [_GPL, _V3], "GPL-3.0": [_GPL, _V3],
    "GPL-2.0-or-later": [_GPL, _V2], "GPL-2.0": [_GPL, _V2],
    "LGPL-3.0-or-later": [_LGPL, _V3], "LGPL-3.0": [_LGPL, _V3],
    "LGPL-2.1-or-later": [_LGPL, _V21], "LGPL-2.1": [_LGPL, _V21],
    "LGPL-2.0-or-later": [r"\bgnu library general public license\b", _V2],
    "AGPL-3.0-or-later": [_AGPL, _V3], "AGPL-3.0": [_AGPL, _V3],
    "MPL-2.0": [r"\bmozilla public license (?:version )?(?:v ?)?2\b"],
    "CC-BY-4.0": [r"\bcc by v?4\b"],
    "CC-BY-SA-4.0": [r"\bcc by sa v?4\b"],
    "CC-BY-NC-4.0": [r"\bcc by nc v?4\b"],
}
