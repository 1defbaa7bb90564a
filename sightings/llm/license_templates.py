"""Texts of common licenses and license notices, by SPDX identifier and form.

Holders and years are left out, as they differ between copies.
"""

_PERMISSION = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
    "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
    "copyright notice and this permission notice shall be included in all copies or substantial portions of the "
    "Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT "
    "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT "
    "SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION "
    "OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
    "DEALINGS IN THE SOFTWARE."
)
_MIT_0 = _PERMISSION.replace(
    ", subject to the following conditions: The above copyright notice and this permission notice shall be included in "
    "all copies or substantial portions of the Software.",
    ".",
)
_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE "
    "IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED "
    "WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
    "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER "
    "IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR "
    "PERFORMANCE OF THIS SOFTWARE."
)
_0BSD = _ISC.replace(", provided that the above copyright notice and this permission notice appear in all copies", "")
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution. "
)
_BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission. "
)
_BSD_DISCLAIMER = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
    "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_APACHE = (
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
    "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
    "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
    "\"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the "
    "specific language governing permissions and limitations under the License."
)
_GPL = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
    "later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without "
    "even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."
)

_MPL = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
    "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
)


def _gnu(license: str, name: str, version: str) -> tuple:
    """Header and notice of a GNU license; its name and version must match."""
    header = _GPL.replace("GNU General Public License", name).replace("version 3", f"version {version}")
    required = (name, f"version {version}")
    notice = f"This work is licensed under the {name}, version {version}."
    return (license, "header", header, required), (license, "notice", notice, required)


def _creative_commons() -> list[tuple]:
    """Notices of each variant and version, which must match with nothing in between."""
    words = {"NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
    found = []
    for variant in ("", "-NC", "-SA", "-ND", "-NC-SA", "-NC-ND"):
        name = "Attribution" + "".join(f"-{words[x]}" for x in variant.split("-")[1:])
        for version, kind in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic")):
            license, short, long = f"CC-BY{variant}-{version}", f"CC BY{variant} {version}", f"{name} {version}"
            notice = f"This work is licensed under a Creative Commons {long} {kind} License."
            found += [(license, "notice", notice, (long,)), (license, "notice", f"Licensed under {short}.", (short,))]
    return found


#: (license, form, text, phrases); a notice names the license, a text or header is its wording. The
#: phrases tell it from its other versions and variants, so they must occur in a match word for word.
TEMPLATES = (
    ("MIT", "text", _PERMISSION, ("permission notice shall be included",)),
    ("MIT-0", "text", _MIT_0, ()),
    ("MIT", "notice", "Released under the MIT License.", ("MIT",)),
    ("MIT", "notice", "Licensed under the MIT License.", ("MIT",)),
    ("ISC", "text", _ISC, ("appear in all copies",)),
    ("0BSD", "text", _0BSD, ()),
    ("BSD-2-Clause", "text", _BSD_CONDITIONS + _BSD_DISCLAIMER, ()),
    ("BSD-3-Clause", "text", _BSD_CONDITIONS + _BSD_NAMES + _BSD_DISCLAIMER, ("endorse or promote products",)),
    ("Apache-2.0", "header", _APACHE, ("Apache License", "2.0")),
    ("Apache-2.0", "notice", "Licensed under the Apache License, Version 2.0.", ("Apache License", "2.0")),
    ("MPL-2.0", "header", _MPL, ("Mozilla Public License", "2.0")),
    *_gnu("GPL-2.0", "GNU General Public License", "2"),
    *_gnu("GPL-3.0", "GNU General Public License", "3"),
    *_gnu("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    *_gnu("LGPL-3.0", "GNU Lesser General Public License", "3"),
    *_gnu("AGPL-3.0", "GNU Affero General Public License", "3"),
    *_creative_commons(),
)
