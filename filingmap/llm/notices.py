"""Usual notices of common licenses, as (SPDX-like name, text) pairs."""

from __future__ import annotations

from itertools import product

# Names as they stand in running text. Versions are named where each version is a license of its own.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache License v2",
                   "Apache License, Version 2", "Apache 2.0 License", "Apache-2 License", "Apache Software License 2.0",
                   "Apache Software License, Version 2.0", "Apache v2 License", "Apache v2.0 License"],
    "Apache-1.1": ["Apache License, Version 1.1", "Apache License 1.1", "Apache Software License, Version 1.1"],
    "MIT": ["MIT License", "MIT/X11 License", "X11 License", "Expat License", "MIT Open Source License",
            "MIT Software License"],
    "GPL": ["GNU General Public License", "GNU GPL", "GNU GPLv2", "GNU GPLv3", "GPL", "GPLv2", "GPLv3", "GPL2", "GPL3",
            "General Public License"],
    "LGPL": ["GNU Lesser General Public License", "GNU Library General Public License", "Lesser General Public License",
             "GNU LGPL", "GNU LGPLv2", "GNU LGPLv3", "LGPL", "LGPLv2", "LGPLv2.1", "LGPLv3"],
    "AGPL": ["GNU Affero General Public License", "Affero General Public License", "GNU AGPL", "GNU AGPLv3", "AGPL",
             "AGPLv3"],
    "GFDL": ["GNU Free Documentation License", "GNU FDL", "GFDL"],
    "BSD": ["BSD License", "BSD 2-Clause License", "BSD 3-Clause License", "BSD 4-Clause License",
            "2-Clause BSD License", "3-Clause BSD License", "4-Clause BSD License", "New BSD License",
            "Modified BSD License", "Revised BSD License", "Simplified BSD License", "FreeBSD License",
            "BSD-style License", "two-clause BSD License", "three-clause BSD License", "BSD 2-Clause", "BSD 3-Clause",
            "Zero-Clause BSD License", "BSD Zero Clause License", "0BSD License"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0",
                "Mozilla Public License v2.0", "MPL 2.0", "MPLv2", "MPL-2.0 License"],
    "MPL-1.1": ["Mozilla Public License 1.1", "Mozilla Public License, Version 1.1", "MPL 1.1"],
    "ISC": ["ISC License", "ISC Software License"],
    "EPL": ["Eclipse Public License", "EPL 1.0", "EPL 2.0", "EPL License"],
    "EUPL": ["European Union Public Licence", "European Union Public License", "EUPL"],
    "CDDL": ["Common Development and Distribution License", "CDDL"],
    "CPL-1.0": ["Common Public License"],
    "BSL-1.0": ["Boost Software License", "Boost License"],
    "Zlib": ["zlib License", "zlib/libpng License"],
    "Unlicense": ["Unlicense"],
    "WTFPL": ["WTFPL", "Do What The Fuck You Want To Public License"],
    "Artistic": ["Artistic License", "Perl Artistic License", "Clarified Artistic License"],
    "OFL-1.1": ["SIL Open Font License", "Open Font License"],
    "PSF": ["Python Software Foundation License", "PSF License"],
    "PostgreSQL": ["PostgreSQL License", "PostgreSQL Licence"],
    "NCSA": ["University of Illinois/NCSA Open Source License", "NCSA Open Source License"],
    "MS-PL": ["Microsoft Public License", "Ms-PL"],
    "MS-RL": ["Microsoft Reciprocal License", "Ms-RL"],
    "OSL-3.0": ["Open Software License"],
    "AFL-3.0": ["Academic Free License"],
    "CECILL": ["CeCILL License", "CeCILL Free Software License"],
    "ODbL-1.0": ["Open Database License", "ODbL"],
    "CC0-1.0": ["CC0", "CC0 1.0", "Creative Commons Zero", "Creative Commons CC0"],
}
BEFORE_NAMES = ["under the", "under an", "under a", "licensed under", "released under", "distributed under",
                "available under", "published under", "provided under", "terms of the", "covered by the",
                "subject to the", "governed by the", "this is the"]
# Identifiers, which name a license only beside words that speak of one.
IDENTIFIERS = {
    "Apache-2.0": ["Apache-2.0", "Apache 2", "Apache v2"], "Apache-1.1": ["Apache-1.1"], "MIT": ["MIT"], "GPL": ["GPL"],
    "LGPL": ["LGPL"], "AGPL": ["AGPL"], "GFDL": ["GFDL"], "BSD": ["BSD", "0BSD"], "MPL-2.0": ["MPL-2.0"],
    "MPL-1.1": ["MPL-1.1"], "ISC": ["ISC"], "EPL": ["EPL"], "EUPL": ["EUPL"], "CDDL": ["CDDL"], "CPL-1.0": ["CPL-1.0"],
    "BSL-1.0": ["BSL-1.0"], "Zlib": ["Zlib"], "Unlicense": ["Unlicense"], "WTFPL": ["WTFPL"], "Artistic": ["Artistic"],
    "OFL-1.1": ["OFL-1.1"], "PSF": ["PSF", "Python-2.0"], "PostgreSQL": ["PostgreSQL"], "NCSA": ["NCSA"],
    "MS-PL": ["MS-PL"], "MS-RL": ["MS-RL"], "OSL-3.0": ["OSL-3.0"], "AFL-3.0": ["AFL-3.0"], "CECILL": ["CECILL"],
    "ODbL-1.0": ["ODbL-1.0"], "CC0-1.0": ["CC0-1.0"],
}
AROUND_IDENTIFIERS = ["SPDX-License-Identifier: {}", "opensource.org/licenses/{}", "licensed under {}",
                      "licensed under the {}", "released under {}", "released under the {}", "distributed under {}",
                      "available under {}", "is {} licensed", "{} licensed software", "under the {} license"]
# Creative Commons conditions, as code and as the spellings of the long name.
CONDITIONS = {
    "BY": ["Attribution"], "BY-SA": ["Attribution-ShareAlike", "Attribution-Share Alike"],
    "BY-NC": ["Attribution-NonCommercial", "Attribution-Non-Commercial"],
    "BY-ND": ["Attribution-NoDerivatives", "Attribution-NoDerivs", "Attribution-No Derivative Works"],
    "BY-NC-SA": ["Attribution-NonCommercial-ShareAlike", "Attribution-Noncommercial-Share Alike",
                 "Attribution-Non-Commercial-Share Alike"],
    "BY-NC-ND": ["Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs",
                 "Attribution-Noncommercial-No Derivative Works"],
}
ENDINGS = ["1.0", "2.0", "2.5", "3.0", "4.0", "License", "Licence", "International", "Unported"]
# What the license texts themselves, or the headers they ask for, say.
SENTENCES = [
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the "
                   "License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    # Short enough that one other word in the name, such as Lesser, leaves too little in common.
    ("GPL", "modify it under the terms of the GNU General Public License as published by"),
    ("LGPL", "modify it under the terms of the GNU Lesser General Public License as published by"),
    ("AGPL", "modify it under the terms of the GNU Affero General Public License as published by"),
    ("GFDL", "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
             "Documentation License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted"),
    ("EPL", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
            "License"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
                "software and accompanying documentation covered by this license"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors "
             "be held liable for any damages arising from the use of this software"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("WTFPL", "Everyone is permitted to copy and distribute verbatim or modified copies of this license document, and "
              "changing it is allowed as long as the name is changed"),
    ("OFL-1.1", "This Font Software is licensed under the SIL Open Font License, Version 1.1"),
    ("PostgreSQL", "Permission to use, copy, modify, and distribute this software and its documentation for any "
                   "purpose, without fee, and without a written agreement is hereby granted"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights"),
    ("CC0-1.0", "creativecommons.org/publicdomain/zero/1.0"),
]


def _creative_commons() -> list[tuple[str, str]]:
    found = []
    for code, spellings in CONDITIONS.items():
        for end in ENDINGS:
            found += [(f"CC-{code}", f"{before} CC {code} {end}") for before in ("under", "under a", "under the")]
            found += [(f"CC-{code}", f"Creative Commons {name} {end}") for name in spellings]
        found += [(f"CC-{code}", f"SPDX-License-Identifier: CC-{code}-{end}") for end in ENDINGS[:5]]
        found += [(f"CC-{code}", f"creativecommons.org/licenses/{code}/{end}") for end in ENDINGS[:5]]
    return found


NOTICES = SENTENCES + [
    (license_name, f"{before} {name}") for license_name, names in NAMES.items()
    for before, name in product(BEFORE_NAMES, names)] + [
    (license_name, around.format(name)) for license_name, names in IDENTIFIERS.items()
    for around, name in product(AROUND_IDENTIFIERS, names)] + _creative_commons()
