"""Known licence texts and notices by SPDX identifier, as they are commonly written.

Punctuation, case, line breaks, copyright statements and spelling variants need not match a scanned text.
Short licences stand here in full, long ones by the digests of their full texts.
"""

LICENSES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "This project is licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
        'applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, '
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
        "governing permissions and limitations under the License.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "This project is licensed under the MIT License.",
    ],
    "ISC": ["Licensed under the ISC License."],
    "WTFPL": [
        "DO WHAT THE FUCK YOU WANT TO PUBLIC LICENSE Version 2, December 2004 Everyone is permitted to copy and distribute "
        "verbatim or modified copies of this license document, and changing it is allowed as long as the name is changed. "
        "DO WHAT THE FUCK YOU WANT TO PUBLIC LICENSE TERMS AND CONDITIONS FOR COPYING, DISTRIBUTION AND MODIFICATION "
        "0. You just DO WHAT THE FUCK YOU WANT TO.",
    ],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License.", "Licensed under the Simplified BSD License."],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.", "Licensed under the New BSD License."],
    "GPL-2.0-only": [
        "This work is licensed under the GNU General Public License, version 2.",
        "Licensed under the GNU General Public License, version 2.",
    ],
    "GPL-3.0-only": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 3.",
    ],
    "LGPL-2.1-only": ["Licensed under the GNU Lesser General Public License, version 2.1."],
    "LGPL-3.0-only": ["Licensed under the GNU Lesser General Public License, version 3."],
    "AGPL-3.0-only": ["Licensed under the GNU Affero General Public License, version 3."],
    "MPL-2.0": [
        "Licensed under the Mozilla Public License, Version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
    "CC0-1.0": ["Licensed under CC0 1.0.", "Licensed under CC0 1.0 Universal."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0."],
    "CC-BY-NC-SA-4.0": ["Licensed under CC BY-NC-SA 4.0."],
}

_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction, including without '
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: "
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
    'the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT '
    "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT "
    "SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
    "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS "
    "IN THE SOFTWARE."
)
_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE "
    'SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL '
    "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
    "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN "
    "AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR "
    "PERFORMANCE OF THIS SOFTWARE."
)
_BSD_CONDITIONS = [
    (
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
        "disclaimer. "
    ),
    (
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution. "
    ),
    (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission. "
    ),
]


def _bsd(conditions: int, numbered: bool) -> str:
    listed = "".join(f"{i}. {text}" if numbered else text for i, text in enumerate(_BSD_CONDITIONS[:conditions], 1))
    return (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: "
        + listed +
        'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED '
        "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
        "PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY "
        "DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
        "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER "
        "CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR "
        "OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH "
        "DAMAGE."
    )


# each text in full, under its usual headings and under none
for _name, _texts, _headings in [
    ("MIT", [_MIT], ["", "MIT", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)", "Expat License", "MIT License"]),
    ("ISC", [_ISC, _ISC.replace("and/or", "and")], ["", "ISC", "The ISC License", "The ISC License (ISC)", "ISC License (ISC)", "ISC License"]),
    *((f"BSD-{n}-Clause", [_bsd(n, False), _bsd(n, True)],
       ["", "BSD License", "The BSD License", f"BSD {n}-Clause", f"The BSD {n}-Clause License", f"{n}-Clause BSD License", f"The {n}-Clause BSD License",
        f"{other} BSD License", f"The {other} BSD License", f"BSD {n}-Clause License"]) for n, other in ((2, "Simplified"), (3, "New"))),
]:
    LICENSES[_name] += [f"{heading} {text}" for text in _texts for heading in _headings]

# SHA-256 of full texts in canonical form, with and without their appendix and with the addresses they were published with
TEXT_DIGESTS = {
    "Apache-2.0": [
        "0a3662df7d3fc3e15f2bf8156d59060a056093bc03168fcec23c1cdb8e4ba43b",
        "2143d69601825d6d77b0fd89fac87d2b0cbd97675fd59b2196f2c3bff7285a36",
        "616beafc01d122b7fa90c42ab6fb5928871fd932cf7d4f8acfd9393299e0e712",
        "7483e1f709ffb6a39f437c600cc7806d09bf93d2d67d1aab137b86cff12baf56",
        "9385e77162734bf297f30f924cb02e25e9b96adc73405f38cf55279760020177",
        "d96d1bbb9b078dbed4d082b369a58e6e497b0b3c15db80f1c233a6346400d815",
    ],
    "Artistic-1.0-Perl": [
        "a39214726c05f47d077916b533faf652733fc2d88e8e742a45d26457427c43fe",
    ],
    "CC0-1.0": [
        "a1c5451395262a9c57097cf8ed1be6259bce24f74691c20b350916c920658336",
    ],
    "GFDL-1.2-only": [
        "091d3d8b9fecc67ae1858f4c2d21c09ef1757c90b3919f795c6e8ff6e83f8019",
    ],
    "GFDL-1.3-only": [
        "02c039ff6013ec01dc618dc26d1a2106e605e7a23bdcda805cc1b3543d57ba83",
    ],
    "GPL-1.0-only": [
        "d7498458a581be1ab5070a941c489e87f63108ce934675e0120c235f88fcada0",
    ],
    "GPL-2.0-only": [
        "b0826b3da16bee0e4579c38394261c3755970c6c51db30107de5b63989176790",
        "c84a18dc89c97e4459ec2ad0f726ea3447ad04c5d1ba5a621a1dcbb5a1ce4f4e",
        "c959e8979f175a5d09d8aedd66d6d15f2b961e629a09f6fce66922419bb9a8de",
    ],
    "GPL-3.0-only": [
        "985878a1c7a4897de6c7f0908ad14787652c2af8e79c64aeef70f4cad6461467",
        "a95b7955332b6dcabb113c9608b12c6d0554296f8dc4bfd5482a0247d14bcf32",
    ],
    "LGPL-2.0-only": [
        "29707cf9e35d2c823e79cc5767a98cd6b33ca3b39982078cfb16747790f527f6",
        "cae44073898d10cf65d69514e091d4a73e1f934616ba1878b9d1edb0c3852d57",
    ],
    "LGPL-2.1-only": [
        "00edb8e0f39bfcfbed8518fed26be8d954f17e5a8eb49fa06f57d16842754fe4",
        "9399a25c7bf3d1056abba0b7bd3666aa103743270f45e1eff943cf42f74c2e3f",
    ],
    "LGPL-3.0-only": [
        "9da940a5cdd0ef8c6da67bf24cbe851115f32bfcb87aa56b7dec93a85f943e6d",
    ],
    "MPL-1.1": [
        "8adcd43e7a5fd04c94308e3e7d7fdd1327ccbfaa9b0ebba97fe1d359f198f574",
    ],
    "MPL-2.0": [
        "b203b68ce18fc8813145291e137d23b974d9d04de13b0366be0bb4431a2d1cb1",
    ],
}

# spellings that mean the same, in lower case: each is read as the second
EQUIVALENT_SPELLINGS = [
    ("licence", "license"), ("organisation", "organization"), ("recognise", "recognize"), ("favour", "favor"), ("honour", "honor"),
    ("whilst", "while"), ("merchantibility", "merchantability"), ("https:", "http:"), ("&", "and"),
]

# wordings that differ by project only, in canonical form: patterns and what each is read as
EQUIVALENT_WORDINGS = [
    ("allrightsreserved", ""),
    ("neitherthenameof.{1,150}?northenamesof(?:its|the|other|any)?contributors", "neitherthenameoftheholdernorthenamesofcontributors"),
    ("softwareisprovidedby.{1,150}?asisand", "softwareisprovidedbytheholderasisand"),
    ("innoeventshall.{1,150}?beliable", "innoeventshalltheholderbeliable"),
    ("asisand.{1,150}?disclaims?allwarranties", "asisandtheauthordisclaimsallwarranties"),
]
