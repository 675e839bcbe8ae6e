"""Texts by which works name their licence: notices, bodies of short licences and heads of long ones.

The wording is that of the licences themselves, since it is what scans look for.
Licences and versions that resemble each other all have their own texts, so that
the best match is the right one.
"""

PERMISSION = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:"""

ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""

REDISTRIBUTION = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""

APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at"""

GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""

MPL = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""

MPL_1 = """The contents of this file are subject to the Mozilla Public License
Version 1.1 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""

UNLICENSE = "This is free and unencumbered software released into the public domain."

CLAUSES = """
1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation
and/or other materials provided with the distribution."""

ADVERTISING = """
3. All advertising materials mentioning features or use of this software must
display the following acknowledgement: This product includes software developed by"""

NO_ENDORSEMENT = """
Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without
specific prior written permission."""

BOOST = """Permission is hereby granted, free of charge, to any person or organization
obtaining a copy of the software and accompanying documentation covered by
this license (the "Software") to use, reproduce, display, distribute,
execute, and transmit the Software, and to prepare derivative works of the
Software, and to permit third-parties to whom the Software is furnished to
do so, all subject to the following:"""

ZLIB = """Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it
freely, subject to the following restrictions:"""

#: (licence, full name, short name, version, date of the text).
GNU = (
    ("GPL-1.0", "GNU General Public License", "GPL", "1", "February 1989"),
    ("GPL-2.0", "GNU General Public License", "GPL", "2", "June 1991"),
    ("GPL-3.0", "GNU General Public License", "GPL", "3", "29 June 2007"),
    ("LGPL-2.0", "GNU Library General Public License", "LGPL", "2", "June 1991"),
    ("LGPL-2.1", "GNU Lesser General Public License", "LGPL", "2.1", "February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License", "LGPL", "3", "29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License", "AGPL", "3", "19 November 2007"),
    ("GFDL-1.1", "GNU Free Documentation License", "GFDL", "1.1", "March 2000"),
    ("GFDL-1.2", "GNU Free Documentation License", "GFDL", "1.2", "November 2002"),
    ("GFDL-1.3", "GNU Free Documentation License", "GFDL", "1.3", "3 November 2008"),
)
GNU_NOTICES = (
    "This program is free software; you can redistribute it and/or modify it under the terms of the {name} "
    "as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version.",
    "This program is free software; you can redistribute it and/or modify it under the terms of the {name} "
    "as published by the Free Software Foundation; version {version} of the License.",
    "This program is free software; you can redistribute it and/or modify it under the terms of the {name} "
    "version {version} as published by the Free Software Foundation.",
)
GFDL_NOTICE = """Permission is granted to copy, distribute and/or modify this document under the
terms of the {name}, Version {version} or any later version published by the Free Software Foundation;"""

#: (part of the licence's short name, part of its full name).
CREATIVE_COMMONS = (
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
CREATIVE_COMMONS_VERSIONS = (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International"))

#: Names of licences as they stand in sentences.  Those without a version also name works that give none.
NAMES = {
    "MIT": ("MIT License", "MIT/X11 License", "Expat License"),
    "ISC": ("ISC License",),
    "BSD": ("BSD License", "BSD-style License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"),
    "Apache": ("Apache License",),
    "Apache-1.1": ("Apache License, Version 1.1", "Apache License 1.1", "Apache 1.1"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0"),
    "MPL-1.1": ("Mozilla Public License, version 1.1", "Mozilla Public License 1.1", "MPL 1.1"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0"),
    "EPL-1.0": ("Eclipse Public License v1.0", "Eclipse Public License 1.0", "Eclipse Public License, version 1.0", "EPL 1.0"),
    "EPL-2.0": ("Eclipse Public License v2.0", "Eclipse Public License 2.0", "Eclipse Public License v. 2.0", "EPL 2.0"),
    "BSL-1.0": ("Boost Software License, Version 1.0", "Boost Software License"),
    "Zlib": ("zlib License",),
    "CC0-1.0": ("CC0 1.0", "CC0", "Creative Commons Zero v1.0 Universal"),
    "Unlicense": ("Unlicense",),
    "GPL": ("GNU General Public License", "GNU GPL", "GPL"),
    "LGPL": ("GNU Lesser General Public License", "GNU LGPL", "LGPL"),
    "AGPL": ("GNU Affero General Public License", "GNU AGPL", "AGPL"),
    "GFDL": ("GNU Free Documentation License", "GFDL"),
} | {
    license: (f"{name}, version {version}", f"{name} v{version}", f"GNU {short} version {version}", f"GNU {short} v{version}",
              f"{short} version {version}", f"{short} v{version}", f"{short}v{version}", license)
    for license, name, short, version, _ in GNU
} | {
    f"CC-{short}-{version}": (f"CC {short} {version}", f"Creative Commons {name} {version} License",
                              f"Creative Commons {name} {version} {kind} License")
    for short, name in CREATIVE_COMMONS for version, kind in CREATIVE_COMMONS_VERSIONS
}
#: Words that tell one licence from another of the same wording.
PROPER_NAMES = frozenset(
    "mit expat isc bsd apache mozilla mpl eclipse epl boost zlib cc cc0 sa nc nd unlicense gpl lgpl agpl gfdl library lesser affero "
    "sharealike noderivatives noncommercial 0bsd".split())
SENTENCES = ("under {}", "under the {}", "under a {}", "under the terms of the {}")

#: (licence, text); a licence can have several texts.
TEMPLATES = (
    ("MIT", PERMISSION),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", ISC),
    ("BSD", REDISTRIBUTION),
    ("BSD", "Licensed under the BSD License."),
    ("Apache-2.0", APACHE),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", GPL),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("MPL-2.0", MPL),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
    ("Unlicense", UNLICENSE),
    ("MIT-0", PERMISSION.removesuffix(", subject to the following conditions:")),
    ("0BSD", ISC.partition(", provided")[0]),
    ("BSD-2-Clause", REDISTRIBUTION + CLAUSES),
    ("BSD-3-Clause", REDISTRIBUTION + CLAUSES + "\n3." + NO_ENDORSEMENT),
    ("BSD-4-Clause", REDISTRIBUTION + CLAUSES + ADVERTISING + "\n4." + NO_ENDORSEMENT),
    ("BSL-1.0", BOOST),
    ("Zlib", ZLIB),
    ("MPL-1.1", MPL_1),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("MPL-1.1", "Mozilla Public License Version 1.1 1. Definitions"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    *((license, f"{name} Version {version}, {date}") for license, name, _, version, date in GNU),
    *((license, notice.format(name=name, version=version)) for license, name, short, version, _ in GNU
      for notice in ((GFDL_NOTICE,) if short == "GFDL" else GNU_NOTICES)),
    *((license, sentence.format(name)) for license, names in NAMES.items() for name in names for sentence in SENTENCES),
    *((license, f"SPDX-License-Identifier: {license}") for license in (*NAMES, "MIT-0", "0BSD", "BSD-4-Clause")),
)
