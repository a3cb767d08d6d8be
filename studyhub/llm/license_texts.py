"""Known licence texts by SPDX identifier, and the names and notices that refer to a licence."""

import re
from importlib.resources import files

_PERMISSION = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
    "to permit persons to whom the Software is furnished to do so, subject to the following conditions:\n\n"
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
    "the Software.\n\n"
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO '
    "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
    "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
    "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS "
    "IN THE SOFTWARE."
)
_ISC_DISCLAIMER = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING '
    "ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, "
    "DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, "
    "WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE "
    "USE OR PERFORMANCE OF THIS SOFTWARE."
)
_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met:\n\n"
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer.\n\n"
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution.\n\n"
)
_BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission.\n\n"
)
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE "
    "USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)

LICENSE_TEXTS = [
    ("MIT", _PERMISSION),
    ("MIT", "MIT License\n\n" + _PERMISSION),
    ("MIT", "The MIT License (MIT)\n\n" + _PERMISSION),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.\n\n" + _ISC_DISCLAIMER,
    ),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.\n\n" + _ISC_DISCLAIMER),
    ("BSD-2-Clause", _BSD_TERMS + _BSD_DISCLAIMER),
    ("BSD-3-Clause", _BSD_TERMS + _BSD_NAMES + _BSD_DISCLAIMER),
]

LICENSE_NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]

# Titles that copies of the short texts carry.
_TITLES = {
    "MIT": ["The MIT License", "MIT License (MIT)", "The MIT License (MIT)", "MIT License"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD", "BSD Zero Clause License (0BSD)"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", 'BSD 2-Clause "Simplified" License', "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License', "New BSD License"],
    "Zlib": ["zlib License", "The zlib License"],
}
_OFFICES = [
    r"51 Franklin (?:Street|St), Fifth Floor,\s+Boston,?\s+MA\s+02110-1301,?\s+USA",
    "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA",
    "675 Mass Ave, Cambridge, MA 02139, USA",
]


def whole_texts():
    """All known licence texts as (name, text), each in the forms in which it is handed on.

    Forms differ in the title of short texts, in the appendix on how to apply
    a licence, in `http` or `https`, and in the office that a text names.
    """
    folder = files(__package__) / "known_licenses"
    texts = LICENSE_TEXTS + [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in folder.iterdir() if f.name.endswith(".txt")]
    texts += [(name, f"{title}\n\n{text}") for name, text in texts for title in _TITLES.get(name, [])]
    forms = set()
    for name, text in texts:
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        signed = re.sub(r"Copyright [\[{]yyyy[\]}].*", "", text)  # with the owner's name there, the line doesn't count
        for form in (text, signed, terms, terms + end):
            for office in (None, *_OFFICES[1:]):
                moved = re.sub(_OFFICES[0], office, form) if office else form
                forms |= {(name, moved), (name, moved.replace("https://", "http://")), (name, re.sub("https?://", "https://", moved))}
    return sorted(forms)


# Names by which notices call a licence, besides its identifier. "{}" is the version.
_FAMILIES = [
    ("Apache-{}", ["1.0", "1.1", "2.0"], ["Apache License {}", "Apache Software License {}", "Apache {}", "ASL {}"]),
    ("MPL-{}", ["1.0", "1.1", "2.0"], ["Mozilla Public License {}", "MPL {}"]),
    ("EPL-{}", ["1.0", "2.0"], ["Eclipse Public License {}", "EPL {}"]),
    ("EUPL-{}", ["1.0", "1.1", "1.2"], ["European Union Public License {}", "EUPL {}"]),
    ("CDDL-{}", ["1.0", "1.1"], ["Common Development and Distribution License {}", "CDDL {}"]),
    ("CPL-{}", ["1.0"], ["Common Public License {}", "CPL {}"]),
    ("AFL-{}", ["1.1", "1.2", "2.0", "2.1", "3.0"], ["Academic Free License {}", "AFL {}"]),
    ("OSL-{}", ["1.0", "1.1", "2.0", "2.1", "3.0"], ["Open Software License {}", "OSL {}"]),
    ("Artistic-{}", ["1.0", "2.0"], ["Artistic License {}"]),
    ("BSL-{}", ["1.0"], ["Boost Software License {}", "Boost Software License", "Boost License"]),
    ("BUSL-{}", ["1.1"], ["Business Source License {}"]),
    ("OFL-{}", ["1.0", "1.1"], ["SIL Open Font License {}", "Open Font License {}", "SIL OFL {}", "OFL {}"]),
    ("ODbL-{}", ["1.0"], ["Open Database License {}", "Open Data Commons Open Database License {}", "Open Database License", "ODbL"]),
    ("ODC-By-{}", ["1.0"], ["Open Data Commons Attribution License {}", "Open Data Commons Attribution License", "ODC-By"]),
    ("PDDL-{}", ["1.0"], ["Open Data Commons Public Domain Dedication and License {}", "PDDL"]),
    ("LPPL-{}", ["1.0", "1.1", "1.2", "1.3a", "1.3c"], ["LaTeX Project Public License {}", "LPPL {}"]),
    ("PHP-{}", ["3.0", "3.01"], ["PHP License {}"]),
    ("PSF-{}", ["2.0"], ["Python Software Foundation License {}", "PSF License {}", "Python Software Foundation License", "PSF License"]),
    ("SSPL-{}", ["1.0"], ["Server Side Public License {}", "SSPL", "SSPL {}"]),
    ("Elastic-{}", ["2.0"], ["Elastic License {}"]),
    ("UPL-{}", ["1.0"], ["Universal Permissive License {}", "UPL {}"]),
    ("Zlib", [""], ["zlib License"]),
    ("NCSA", [""], ["University of Illinois/NCSA Open Source License", "NCSA Open Source License"]),
    ("MS-PL", [""], ["Microsoft Public License"]),
    ("MS-RL", [""], ["Microsoft Reciprocal License"]),
    ("PostgreSQL", [""], ["PostgreSQL License"]),
    ("Ruby", [""], ["Ruby License"]),
    ("Vim", [""], ["Vim License"]),
    ("OpenSSL", [""], ["OpenSSL License"]),
    ("X11", [""], ["X11 License"]),
    ("Unlicense", [""], ["The Unlicense"]),
    ("WTFPL", [""], ["Do What The Fuck You Want To Public License", "Do What The Fuck You Want To Public License 2", "WTFPL 2"]),
    ("ISC", [""], ["ISC License"]),
    ("MIT", [""], ["MIT License", "MIT License (MIT)", "MIT/Expat License", "Expat License", "MIT open source license"]),
    ("MIT-0", [""], ["MIT No Attribution License"]),
    ("0BSD", [""], ["BSD Zero Clause License", "Zero-Clause BSD License", "0-Clause BSD License"]),
    ("BSD-{}-Clause", ["1", "2", "3", "4"], ["BSD {}-Clause License", "{}-Clause BSD License", "BSD-{} License"]),
    ("BSD-2-Clause", [""], ["Simplified BSD License", "FreeBSD License", 'BSD 2-Clause "Simplified" License']),
    ("BSD-3-Clause", [""], ["New BSD License", "Modified BSD License", "Revised BSD License", 'BSD 3-Clause "New" or "Revised" License']),
    ("CC0-{}", ["1.0"], ["CC0", "Creative Commons Zero", "Creative Commons Zero {}", "CC0 {} Universal", "Creative Commons CC0 {} Universal", "Creative Commons CC0", "Creative Commons CC0 {}", "CC0 {} Universal Public Domain Dedication"]),
]
_GNU = [
    ("GPL", ["1.0", "2.0", "3.0"], "General Public License"),
    ("LGPL", ["2.0", "2.1", "3.0"], "Lesser General Public License"),
    ("LGPL", ["2.0"], "Library General Public License"),
    ("AGPL", ["3.0"], "Affero General Public License"),
    ("GFDL", ["1.1", "1.2", "1.3"], "Free Documentation License"),
]
_LATER = [" or later", " or any later version", " or (at your option) any later version", " or newer", " and later"]
_CREATIVE_COMMONS = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}
_ELEMENTS = ["BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"]


def notice_names():
    """Names under which notices refer to licences, as (identifier, name)."""
    names = [(key.format(v), n.format(v)) for key, versions, known in _FAMILIES for v in versions for n in (key, *known)]
    for short, versions, title in _GNU:
        for v in versions:
            calls = [f"{gnu}{n}" for gnu in ("", "GNU ") for n in (f"{short} {v}", f"{title} {v}", f"{title} ({short}) {v}", f"{short}{v}", f"{short}v{v}", f"{short}v{v.removesuffix('.0')}")]
            calls += [f"version {v} of the GNU {title}", f"version {v} of the {short}"]
            names += [(f"{short}-{v}-only", n + only) for n in calls for only in ("", " only")]
            names += [(f"{short}-{v}-or-later", n + later) for n in calls for later in _LATER]
    for elements in _ELEMENTS:
        parts = [_CREATIVE_COMMONS[e] for e in elements.split("-")]
        for v, scope in [("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")]:
            spelled = {"-".join(parts), "-".join(parts).replace("ShareAlike", "Share Alike").replace("NoDerivatives", "No Derivatives")}
            spelled |= {s.replace("Derivatives", "Derivs") for s in spelled}
            for name in [f"CC {elements}", f"Creative Commons {elements}", *(f"Creative Commons {s}" for s in spelled), *(f"Creative Commons {s} (CC {elements})" for s in spelled)]:
                names += [(f"CC-{elements}-{v}", f"{name} {v}{end}") for end in ("", f" {scope}", f" {scope} Public License")]
    return names
