"""Known licence notices by SPDX licence id, each with the words that tell it from other licences.

There are three sorts: sentences that name a licence, the headers of source
files, and full licence texts. A licence family named without a version or
clause count has an id of the form ``LicenseRef-BSD``.
"""

from __future__ import annotations

from importlib.resources import files
from itertools import product

LEADS = ("Licensed under", "Released under", "Distributed under the terms of", "This work is licensed under")

#: How sentences name each licence; the words between asterisks tell it from the others.
NAMES = {
    "MIT": ["the *MIT* License"],
    "MIT-0": ["the *MIT No Attribution* License", "the *MIT 0* License"],
    "Apache-2.0": ["the *Apache* License, *Version 2*", "the *Apache* License *2*", "the *Apache 2* License"],
    "Apache-1.1": ["the *Apache* License, *Version 1.1*", "the *Apache* License *1.1*"],
    "LicenseRef-BSD": ["the *BSD* License"],
    "0BSD": ["the *Zero Clause BSD* License", "the *0BSD* License"],
    "BSD-2-Clause": ["the *BSD 2 Clause* License", "the *2 Clause BSD* License", "the *Simplified BSD* License", "the *FreeBSD* License"],
    "BSD-3-Clause": ["the *BSD 3 Clause* License", "the *3 Clause BSD* License", "the *New BSD* License", "the *Modified BSD* License"],
    "BSD-4-Clause": ["the *BSD 4 Clause* License", "the *4 Clause BSD* License", "the *Original BSD* License"],
    "ISC": ["the *ISC* License"],
    "Zlib": ["the *zlib* License"],
    "BSL-1.0": ["the *Boost Software* License, *Version 1*", "the *Boost Software* License *1*"],
    "Unlicense": ["the *Unlicense*"],
    "WTFPL": ["the *WTFPL*"],
    "MPL-1.1": ["the *Mozilla Public* License, *Version 1.1*", "the *Mozilla Public* License *1.1*", "the *MPL 1.1*"],
    "MPL-2.0": ["the *Mozilla Public* License, *Version 2*", "the *Mozilla Public* License *2*", "the *MPL 2*"],
    "EPL-1.0": ["the *Eclipse Public* License, *Version 1*", "the *Eclipse Public* License *1*", "the *EPL 1*"],
    "EPL-2.0": ["the *Eclipse Public* License, *Version 2*", "the *Eclipse Public* License *2*", "the *EPL 2*"],
    "EUPL-1.2": ["the *European Union Public* Licence, *Version 1.2*", "the *EUPL 1.2*"],
    "Artistic-2.0": ["the *Artistic* License, *Version 2*", "the *Artistic* License *2*"],
    "CC0-1.0": ["*CC0 1* Universal", "*CC0*", "the *Creative Commons Zero* License", "the *Creative Commons CC0 1* Universal License"],
}
GNU = {"GPL": "General", "LGPL": "Lesser General", "AGPL": "Affero General", "GFDL": "Free Documentation"}
GNU_VERSIONS = {"GPL": ("1", "2", "3"), "LGPL": ("2", "2.1", "3"), "AGPL": ("3",), "GFDL": ("1.1", "1.2", "1.3")}
CC_TERMS = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
CC_LICENSES = ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

#: Other notices, marked in the same way.
NOTICES = [
    ("MIT", "Permission is hereby granted, free of charge, *to any person obtaining a copy of this software* and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("LicenseRef-BSD", "*Redistribution and use in source and binary forms*, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the *Mozilla Public* License, v. *2.0*."),
    ("CC0-1.0", "To the extent possible under law, the author has *waived all copyright* and related or neighboring rights to this work."),
    ("Unlicense", "This is free and *unencumbered software* released into the public domain."),
]

#: The words of each full text that no other licence has in that place.
TEXT_MARKS = {
    "0BSD": ["with or without fee is hereby granted"],
    "Apache-2.0": ["version 2.0 january 2004"],
    "Artistic-1.0-Perl": ["intent of this document is to state"],
    "BSD-2-Clause": ["redistributions in binary form must reproduce"],
    "BSD-3-Clause": ["redistributions in binary form must reproduce", "endorse or promote products"],
    "BSD-4-Clause": ["all advertising materials mentioning features", "endorse or promote products"],
    "BSL-1.0": ["any person or organization obtaining a copy"],
    "CC0-1.0": ["cc0 1.0 universal"],
    "GFDL-1.2": ["free documentation license version 1.2"],
    "GFDL-1.3": ["free documentation license version 1.3"],
    "GPL-1.0": ["gnu general public license version 1"],
    "GPL-2.0": ["gnu general public license version 2"],
    "GPL-3.0": ["gnu general public license version 3"],
    "ISC": ["and this permission notice appear in all copies"],
    "LGPL-2.0": ["gnu library general public license version 2"],
    "LGPL-2.1": ["gnu lesser general public license version 2.1"],
    "LGPL-3.0": ["gnu lesser general public license version 3"],
    "MIT": ["to any person obtaining a copy of this software", "this permission notice shall be included"],
    "MIT-0": ["to any person obtaining a copy of this software", "furnished to do so the software is provided"],
    "MPL-1.1": ["mozilla public license version 1.1"],
    "MPL-2.0": ["mozilla public license version 2.0"],
    "Unlicense": ["unencumbered software"],
    "Zlib": ["the origin of this software must not be misrepresented"],
}


def _marked(name: str, text: str) -> tuple[str, str, list[str]]:
    """A notice with its marks taken out of the text."""
    return name, text.replace("*", ""), text.split("*")[1::2]


def known_notices() -> list[tuple[str, str, list[str]]]:
    """All notices as (licence id, text, marks); a mark is a phrase that a match must hold as it stands."""
    names = [(license_id, name) for license_id, forms in NAMES.items() for name in forms]
    headers = []
    for family, versions in GNU_VERSIONS.items():
        title = f"*GNU {GNU[family]}* License" if family == "GFDL" else f"*GNU {GNU[family]} Public* License"
        names += [(f"LicenseRef-{family}", f"the {title}"), (f"LicenseRef-{family}", f"the *GNU {family}*"), (f"LicenseRef-{family}", f"the *{family}*")]
        for version in versions:
            license_id = f"{family}-{version}" if "." in version else f"{family}-{version}.0"
            names += [(license_id, form) for form in (f"the {title}, *version {version}*", f"the *GNU {family} version {version}*", f"the *{family} {version}*", f"the *{family}v{version}*")]
            headers.append((license_id, f"This program is free software; you can redistribute it and/or modify it under the terms of the {title} as published by the Free Software Foundation; either *version {version}* of the License"))
    for terms, version in product(CC_LICENSES, CC_VERSIONS):
        long = " ".join(CC_TERMS[t] for t in terms.split("-"))
        names += [(f"CC-{terms}-{version}", f"*CC {terms} {version}*"), (f"CC-{terms}-{version}", f"a *Creative Commons {long} {version}* International License")]
    notices = [_marked(license_id, f"{lead} {name}.") for (license_id, name), lead in product(names, LEADS)]
    notices += [_marked(*notice) for notice in [*headers, *NOTICES]]
    texts = {name: files("feedstar.llm").joinpath("license_texts", f"{name}.txt").read_text("utf-8") for name in TEXT_MARKS}
    notices += [(name, text, TEXT_MARKS[name]) for name, text in texts.items()]
    # The Affero text is the general one with another title and another section 13.
    affero = texts["GPL-3.0"].replace("GNU GENERAL", "GNU AFFERO GENERAL").replace("GNU General", "GNU Affero General").replace("29 June", "19 November")
    return [*notices, ("AGPL-3.0", affero, ["gnu affero general public license version 3"])]
