"""Full texts of short, widely used software licences, without copyright lines, and digests of long ones."""

_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so"""

_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE."""

_AUTHOR_DISCLAIMS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY
WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

LICENCES = {
    "MIT": f"""MIT License

{_GRANT}, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

{_AS_IS}""",
    "ISC": f"""ISC License

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

{_AUTHOR_DISCLAIMS}""",
    "0BSD": f"""BSD Zero Clause License

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.

{_AUTHOR_DISCLAIMS}""",
    "BSD-2-Clause": f"""{_BSD_CONDITIONS}

{_BSD_DISCLAIMER}""",
    "BSD-3-Clause": f"""{_BSD_CONDITIONS}

3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.

{_BSD_DISCLAIMER}""",
    "Zlib": """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it
and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.

3. This notice may not be removed or altered from any source distribution.""",
}

# Lines that may head a licence's text, or be left out.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)", "Expat License"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)", "The ISC License (ISC)"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD", "BSD Zero Clause License (0BSD)", "0BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", "Simplified BSD License", "BSD License", "The BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", "New BSD License", "Modified BSD License", "BSD License",
                     "The BSD License"],
    "Zlib": ["zlib License", "The zlib License", "zlib/libpng License", "The zlib/libpng License"],
}

# Digests of the canonical forms of long licences: with and without the appendix on
# how to apply them, and with either form of web addresses.
DIGESTS = {
    "Apache-2.0": [
        "480048f3bcda2895be0885f32103b34d49c780c739e0097b3b72318d42eadec4",
        "bb0f4b69fbab764d59b3ce36b6507a92dc93b6d8934b8d62f0ec93bb86205c71",
        "c58128994359d70ecdbe9a0cfe8807947ff7dd73a9ace147b8d54ac9e2820125",
        "d4ba880401576571ec26a5bae5f9e6db598ee980a6ced02fc2a945415310651e",
        "e5a422f0b0e8155fe5585ac954d48a04465e741428a824b473a68a275b6f507c",
        "fe42ac36eee1c47e34aa89c60faa8df925525844637bcb14237411394c5e0334",
    ],
    "CC0-1.0": [
        "c5287f3bb4abe1b6c040d7e9eaf2ce7087b226bb1e53336e6eb6ddc2dbd62bb8",
    ],
    "GFDL-1.2": [
        "091d3d8b9fecc67ae1858f4c2d21c09ef1757c90b3919f795c6e8ff6e83f8019",
        "f187586d8025247faa82e3d534a7b91b7f31bf8b8239bda8706670e476dc34c6",
    ],
    "GFDL-1.3": [
        "02c039ff6013ec01dc618dc26d1a2106e605e7a23bdcda805cc1b3543d57ba83",
        "eb752f7e406ec204332de85fe07d8b55be67b1ac6a92c4d5c7ba1fa9b3133850",
    ],
    "GPL-1.0": [
        "0fd74e6f24738ca0c19c7a9868b74d7ce88749df0e6c8637712f9464fa5bf2aa",
        "42ffe8835b530b9b0bca4d19237a0dc160902d1fc399220553b93c33697aeb18",
        "bcb38aa2b8a0b1776101ad89387d706cf24c12d638b887588720591a839339e0",
    ],
    "GPL-2.0": [
        "8522c85260f2761e626c297e5181d805cd00fe055ef16ca2338d518921154343",
        "a74f1eeb28b124d61f4b41d1dfdae0bbf57f0626948953dde2fcf7105aed65f5",
        "f9fc899c93bd744c70a0e48c2bc663cb904023ebd364b4db06be4be809ef7119",
    ],
    "GPL-3.0": [
        "0c63ec9bb105c061b5a264eb2a7eb0f4b65030ee37ac77ef1d601be1b2ae11a4",
        "31abd31907523c3b7b2b9b27a811b1fadab7ba64965e11a32e5fe4f8ffc65ad7",
        "5598f73404e17e433ee2bb4c4429508999ba0443202d907c673c6e44a73acaf5",
        "d16e6503dba5ddaabc9eb815ef3eb42c9482b2fe45930c63eb2c86d35a291ed5",
    ],
    "LGPL-2.0": [
        "278cb310c3d7280628f95612548b8550a896070bda5959add7c74c26866020fd",
        "500e9f0fe31c621ca7185e4cca4c88762e5e072d2c2d97860e0c3dee6e3a09e5",
        "7d51fdf1aaccc762ac82d87f56ef23ae05f6acaa93b4746cf5d34c0758e39fb4",
    ],
    "LGPL-2.1": [
        "06b87bd24a687c27b3811c58867c2fd8ae540ec3422469175ad23d5b86d6c6d0",
        "772f3cf2ad4ec4e578a3a0aa8236aef81dfc33a6cf099ec27fa130ee1f8f12de",
        "e6ec72f759ac8a704f7c12b86401c424376fa9c5ae22cdd4eb0ad6217611dbc0",
    ],
    "LGPL-3.0": [
        "9da940a5cdd0ef8c6da67bf24cbe851115f32bfcb87aa56b7dec93a85f943e6d",
    ],
    "MPL-1.1": [
        "9b6a1394670ca906f6d09b90ebbc274cb5ebb00150f1c1c43661bb5b8bb59819",
        "df6ea3b10b45c321bd9dac211f4c34668e084d12c97ad61289111296b79a677a",
    ],
    "MPL-2.0": [
        "71146a0d6e9425b18dd5d6a1b5141eab309c03ea4fae946eadfb5d069de504eb",
        "af239e1ed094c9d81432dff212f594bccfcafa8ee9f8709fbab96642893642da",
    ],
}

# Spellings that licence matching treats as equal: variant, then the form used here.
SPELLINGS = {
    "acknowledgement": "acknowledgment", "analogue": "analog", "analyse": "analyze", "artefact": "artifact",
    "authorisation": "authorization", "authorised": "authorized", "calibre": "caliber", "cancelled": "canceled",
    "capitalisations": "capitalizations", "catalogue": "catalog", "categorise": "categorize", "centre": "center",
    "emphasised": "emphasized", "favour": "favor", "favourite": "favorite", "fulfil": "fulfill",
    "fulfilment": "fulfillment", "initialise": "initialize", "judgement": "judgment", "labelling": "labeling",
    "labour": "labor", "licence": "license", "maximise": "maximize", "modelled": "modeled", "modelling": "modeling",
    "offence": "offense", "optimise": "optimize", "organisation": "organization", "organise": "organize",
    "practise": "practice", "programme": "program", "realise": "realize", "recognise": "recognize",
    "signalling": "signaling", "utilisation": "utilization", "whilst": "while", "wilful": "willful",
}
