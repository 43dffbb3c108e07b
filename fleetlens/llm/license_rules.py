"""Signature rules for licence mentions, over text in the scanner's word form:
lower-case runs of letters and digits, one space apart, so that "GPL-2.0+" reads
"gpl 2 0".

NAMES holds names that say enough alone; IDS holds short names that are common words
or letters elsewhere, such as "MIT". FORMS and ID_FORMS are the ways in which a text
grants or names a licence; every name is looked for in each form of its group. TEXTS
holds sentences of the licences themselves, their headers, links to them and notices
of reserved rights, which stand as they are.

An entry has a label, a keyword without which its pattern can't match, and the
pattern. Where patterns cover the same words, the earlier entry wins; a longer match
suppresses those inside it. A weight says how surely the text states its terms.
"""

#: Phrases that are always reported: phrase and label.
PHRASES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)

NAMES = (
    ("agpl-3.0", "affero", r"gnu affero general public license (?:version |v)?3(?: 0)?(?: or (?:any )?later)?"),
    ("agpl-3.0", "agpl", r"(?:gnu )?agpl ?v?3(?: 0)?(?: only| or later)?"),
    ("agpl", "affero", r"(?:gnu )?affero general public license"),
    ("lgpl-2.1", "lesser", r"gnu lesser general public license (?:version |v)?2 1(?: or (?:any )?later)?"),
    ("lgpl-3.0", "lesser", r"gnu lesser general public license (?:version |v)?3(?: 0)?(?: or (?:any )?later)?"),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl ?v?2 1(?: only| or later)?"),
    ("lgpl-3.0", "lgpl", r"(?:gnu )?lgpl ?v?3(?: 0)?(?: only| or later)?"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public license"),
    ("lgpl-2.0", "library", r"gnu library general public license"),
    ("gpl-2.0", "general public", r"gnu general public license (?:version |v)2(?: 0)?(?: or (?:any )?later)?"),
    ("gpl-3.0", "general public", r"gnu general public license (?:version |v)3(?: 0)?(?: or (?:any )?later)?"),
    ("gpl-2.0", "gpl", r"(?:gnu )?gpl ?v?2(?: 0)?(?: only| or later)?"),
    ("gpl-3.0", "gpl", r"(?:gnu )?gpl ?v?3(?: 0)?(?: only| or later)?"),
    ("gfdl", "free documentation", r"gnu free documentation license(?: version 1 [123])?"),
    ("gpl", "general public", r"(?:gnu )?general public license"),
    ("apache-1.1", "apache", r"apache (?:software )?license (?:version )?1 1"),
    ("apache-2.0", "apache", r"apache (?:software )?license (?:version |v)?2(?: 0)?"),
    ("apache-2.0", "apache", r"apache 2 0(?: license)?"),
    ("bsd-2-clause", "bsd", r"(?:simplified bsd|bsd 2 clause|2 clause bsd|two clause bsd)(?: license)?"),
    ("bsd-3-clause", "bsd", r"(?:new bsd|modified bsd|bsd 3 clause|3 clause bsd|three clause bsd)(?: license)?"),
    ("bsd-4-clause", "bsd", r"(?:original bsd|bsd 4 clause|4 clause bsd)(?: license)?"),
    ("0bsd", "bsd", r"(?:0bsd|zero clause bsd)(?: license)?"),
    ("bsd", "bsd", r"bsd (?:style )?license"),
    ("mit-0", "mit", r"mit no attribution(?: license)?"),
    ("mit", "mit", r"mit (?:x11 |expat )?license"),
    ("mit", "expat", r"expat license"),
    ("mit", "hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "isc", r"isc license"),
    ("isc", "permission to use", r"permission to use copy modify and or distribute this software for any purpose"),
    ("mpl-1.1", "mozilla", r"mozilla public license (?:version |v)?1 1"),
    ("mpl-2.0", "mozilla", r"mozilla public license (?:version |v)?2(?: 0)?"),
    ("mpl", "mozilla", r"mozilla public license"),
    ("epl-1.0", "eclipse", r"eclipse public license (?:version |v)?1(?: 0)?"),
    ("epl-2.0", "eclipse", r"eclipse public license (?:version |v)?2(?: 0)?"),
    ("epl", "eclipse", r"eclipse public license"),
    ("cddl", "common development", r"common development and distribution license(?: version 1 [01])?"),
    ("cpl-1.0", "common public", r"common public license(?: version 1 0)?"),
    ("eupl", "european union", r"european union public licen[cs]e(?: version 1 [12])?"),
    ("artistic-2.0", "artistic", r"artistic license 2(?: 0)?"),
    ("artistic", "artistic", r"artistic license"),
    ("zlib", "zlib", r"zlib(?: libpng)? license"),
    ("boost-1.0", "boost", r"boost software license(?: version 1 0)?"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl(?: version 2)?"),
    ("postgresql", "postgresql", r"postgresql license"),
    ("python-2.0", "python", r"python software foundation license(?: version 2)?"),
    ("ofl-1.1", "open font", r"(?:sil )?open font license(?: version)?(?: 1 1)?"),
    ("odbl", "open database", r"open database license"),
    ("odc-by", "open data commons", r"open data commons attribution license"),
    ("ogl", "open government", r"open government licen[cs]e(?: v?[123] 0)?"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc-by-nc-nd", "cc by", r"cc by nc nd(?: [1234] [05])?"),
    ("cc-by-nc-sa", "cc by", r"cc by nc sa(?: [1234] [05])?"),
    ("cc-by-nc", "cc by", r"cc by nc(?: [1234] [05])?"),
    ("cc-by-nd", "cc by", r"cc by nd(?: [1234] [05])?"),
    ("cc-by-sa", "cc by", r"cc by sa(?: [1234] [05])?"),
    ("cc-by-4.0", "cc by", r"cc by 4 0"),
    ("cc-by-nc-nd", "creative commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s"),
    ("cc-by-nc-sa", "creative commons", r"creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc", "creative commons", r"creative commons attribution non ?commercial"),
    ("cc-by-sa", "creative commons", r"creative commons attribution share ?alike"),
    ("cc-by-nd", "creative commons", r"creative commons attribution no ?deriv(?:ative)?s"),
    ("cc-by", "creative commons", r"creative commons attribution"),
    ("creative-commons", "creative commons", r"creative commons licen[cs]e"),
    ("public-domain", "public domain", r"(?:in|into|to) the public domain"),
    ("agpl-3.0", "affero", r"gnu affero general public license as published by the free software foundation (?:either )?version 3(?: 0)?(?: of the license)?(?: or at your option any later version)?"),
    ("lgpl-2.0", "library", r"gnu library general public license as published by the free software foundation (?:either )?version 2(?: of the license)?(?: or at your option any later version)?"),
    ("lgpl-2.1", "lesser", r"gnu lesser general public license as published by the free software foundation (?:either )?version 2 1(?: of the license)?(?: or at your option any later version)?"),
    ("lgpl-3.0", "lesser", r"gnu lesser general public license as published by the free software foundation (?:either )?version 3(?: 0)?(?: of the license)?(?: or at your option any later version)?"),
    ("gpl-2.0", "general public", r"gnu general public license (?:version 2 )?as published by the free software foundation (?:either )?version 2(?: of the license)?(?: or at your option any later version)?"),
    ("gpl-2.0", "general public", r"gnu general public license version 2 (?:only )?as published by the free software foundation"),
    ("gpl-3.0", "general public", r"gnu general public license as published by the free software foundation (?:either )?version 3(?: of the license)?(?: or at your option any later version)?"),
    ("gpl-1.0", "general public", r"gnu general public license as published by the free software foundation (?:either )?version 1(?: of the license)?(?: or at your option any later version)?"),
    ("gpl-1.0", "gpl", r"(?:gnu )?gpl ?v?1(?: 0)?(?: only| or later)?"),
    ("lgpl-2.0", "lgpl", r"(?:gnu )?lgpl ?v?2(?: 0)?(?: only| or later)?"),
    ("agpl-1.0", "agpl", r"agpl ?v?1(?: 0)?(?: only| or later)?"),
    ("agpl", "agpl", r"(?:gnu )?agpl(?: licen[cs]e)?"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl(?: licen[cs]e)?"),
    ("gpl", "gpl", r"(?:gnu )?gpl(?: licen[cs]e)?"),
    ("apache-1.0", "apache", r"apache (?:software )?license (?:version )?1 0"),
    ("apache-1.1", "apache", r"apache 1 1(?: license)?"),
    ("apache-2.0", "apache", r"apache ?v?2 license"),
    ("apache", "apache", r"apache (?:software |public )?licen[cs]e"),
    ("bsd-3-clause-clear", "bsd", r"(?:clear bsd|bsd 3 clause clear)(?: license)?"),
    ("bsd-2-clause-patent", "bsd", r"(?:bsd 2 clause patent|bsd 2 clause plus patent)(?: license)?"),
    ("bsd-2-clause", "freebsd", r"freebsd license"),
    ("bsd-1-clause", "bsd", r"(?:bsd 1 clause|1 clause bsd)(?: license)?"),
    ("mit", "x11", r"mit x11(?: license)?"),
    ("mpl-1.0", "mozilla", r"mozilla public license (?:version |v)?1 0"),
    ("mpl-2.0", "mozilla", r"mozilla public license v 2 0"),
    ("epl-1.0", "eclipse", r"eclipse public license v ?1 0"),
    ("epl-2.0", "eclipse", r"eclipse public license v ?2 0"),
    ("edl-1.0", "eclipse distribution", r"eclipse distribution license(?: v(?:ersion)? ?1 0)?"),
    ("ms-pl", "microsoft public", r"microsoft public license"),
    ("ms-rl", "microsoft reciprocal", r"microsoft reciprocal license"),
    ("osl-3.0", "open software", r"open software license(?: v(?:ersion)? ?3 0)?"),
    ("afl-3.0", "academic free", r"academic free license(?: v(?:ersion)? ?3 0)?"),
    ("qpl-1.0", "q public", r"q public license(?: version 1 0)?"),
    ("ipl-1.0", "ibm public", r"ibm public license(?: version 1 0)?"),
    ("apsl-2.0", "apple public", r"apple public source license(?: version 2 0)?"),
    ("upl-1.0", "universal permissive", r"universal permissive license(?: v(?:ersion)? ?1 0)?"),
    ("ecl-2.0", "educational community", r"educational community license(?: version 2 0)?"),
    ("rpl-1.5", "reciprocal public", r"reciprocal public license(?: version)?(?: 1 5)?"),
    ("cpal-1.0", "common public attribution", r"common public attribution license(?: version 1 0)?"),
    ("cecill", "cecill", r"cecill(?: [bc])?(?: (?:v|version )?[12](?: [01])?)?(?: license)?"),
    ("mulan-psl-2.0", "mulan", r"mulan (?:psl|permissive software license)(?: ?v?2)?"),
    ("lppl", "latex project", r"latex project public license(?: version 1 [0123][abc]?)?"),
    ("ncsa", "ncsa", r"university of illinois ncsa open source license"),
    ("busl-1.1", "business source", r"business source license(?: 1 1)?"),
    ("sspl-1.0", "server side", r"server side public license(?: v(?:ersion)? ?1)?"),
    ("elastic-2.0", "elastic", r"elastic license(?: 2 0| v2)?"),
    ("polyform", "polyform", r"polyform (?:noncommercial|small business|perimeter|shield|strict) license(?: 1 0 [01])?"),
    ("openrail", "openrail", r"(?:creativeml |bigscience |bigcode )?(?:openrail(?: ?m)?|open rail m)(?: license)?"),
    ("llama", "llama", r"llama (?:2 |3 |3 [123] |4 )?community license(?: agreement)?"),
    ("php-3.01", "php", r"php license(?: version 3 01)?"),
    ("ruby", "ruby", r"ruby license"),
    ("vim", "vim", r"vim license"),
    ("openssl", "openssl", r"openssl license"),
    ("beerware", "beer", r"beer ?ware license"),
    ("pddl-1.0", "public domain dedication", r"(?:open data commons )?public domain dedication and licen[cs]e"),
    ("cdla-permissive-2.0", "community data", r"community data license agreement permissive(?: version)?(?: 2 0)?"),
    ("cdla-sharing-1.0", "community data", r"community data license agreement sharing(?: version)?(?: 1 0)?"),
    ("dl-de-by-2.0", "datenlizenz", r"datenlizenz deutschland namensnennung(?: version)?(?: 2 0)?"),
    ("dl-de-zero-2.0", "datenlizenz", r"datenlizenz deutschland zero(?: version)?(?: 2 0)?"),
    ("etalab-2.0", "licence ouverte", r"licence ouverte(?: open licence)?(?: version)?(?: 2 0)?"),
    ("cc0-1.0", "creative commons", r"creative commons (?:zero|cc0)(?: v?1 0)?(?: universal)?"),
    ("cc-by-3.0", "cc by", r"cc by 3 0"),
    ("cc-by-2.5", "cc by", r"cc by 2 5"),
    ("cc-by-2.0", "cc by", r"cc by 2 0"),
    ("cc-by-1.0", "cc by", r"cc by 1 0"),
    ("cc-by", "cc by", r"cc by"),
    ("cc-by-4.0", "creative commons", r"creative commons attribution 4 0(?: international)?(?: public)?(?: licen[cs]e)?"),
    ("cc-by-3.0", "creative commons", r"creative commons attribution 3 0(?: unported)?(?: licen[cs]e)?"),
    ("creative-commons", "creative commons", r"creative commons"),
)

FORMS = (
    (1.0, r"spdx license identifier {name}"),
    (0.9, r"(?:is |are )?(?:licensed|released|distributed|available|published) under (?:the |a )?(?:terms of (?:the )?)?{name}"),
    (0.8, r"(?:subject to|under) the (?:terms|conditions) (?:and conditions )?of (?:the )?{name}"),
    (0.6, r"{name}"),
)

#: Short names as SPDX writes them, each its own label, and below those with the label of their full name.
IDS = """
    MIT MIT-0 MIT-CMU MIT-Modern-Variant ISC X11 Zlib NCSA 0BSD BlueOak-1.0.0 MPL-1.0 MPL-1.1 MPL-2.0 EPL-1.0 EPL-2.0
    AFL-1.1 AFL-1.2 AFL-2.0 AFL-2.1 AFL-3.0 OSL-1.0 OSL-1.1 OSL-2.0 OSL-2.1 OSL-3.0 APSL-1.0 APSL-1.1 APSL-1.2 APSL-2.0
    Artistic-1.0 Artistic-2.0 CPL-1.0 CPAL-1.0 ECL-1.0 ECL-2.0 EFL-2.0 IPL-1.0 LPL-1.02 LPPL-1.2 LPPL-1.3a LPPL-1.3c
    MS-PL MS-RL MulanPSL-1.0 MulanPSL-2.0 NASA-1.3 NPL-1.0 NPL-1.1 NPOSL-3.0 OFL-1.0 OFL-1.1 OLDAP-2.8 PHP-3.0 PHP-3.01
    PostgreSQL PSF-2.0 Python-2.0 QPL-1.0 RPL-1.1 RPL-1.5 RPSL-1.0 RSCPL Ruby SISSL Sleepycat SPL-1.0 UPL-1.0 Unicode-3.0
    Unicode-DFS-2016 Unlicense Vim W3C WTFPL Watcom-1.0 Xnet ZPL-2.0 ZPL-2.1 Zend-2.0 OpenSSL SSLeay curl libpng-2.0
    libtiff IJG FTL HPND ICU NTP Beerware JSON TCL Info-ZIP bzip2-1.0.6 SGI-B-2.0 SMLNJ BUSL-1.1 SSPL-1.0 Elastic-2.0
    PDDL-1.0 CDLA-Permissive-1.0 CDLA-Permissive-2.0 CDLA-Sharing-1.0 CERN-OHL-P-2.0 CERN-OHL-S-2.0 CERN-OHL-W-2.0
    CAL-1.0 OGTSL OCLC-2.0 Motosoto Nokia Frameworx-1.0 Entessa EUDatagrid CUA-OPL-1.0 CNRI-Python CATOSL-1.1 AAL
""".split()
ALIASES = (
    ("boost-1.0", "bsl", r"bsl 1 0"),
    ("cddl", "cddl", r"cddl(?: 1 [01])?"),
    ("eupl", "eupl", r"eupl(?: v?1 [012])?"),
    ("gfdl", "gfdl", r"gfdl(?: 1 [123])?(?: only| or later)?"),
    ("odbl", "odbl", r"odbl(?: 1 0)?"),
    ("odc-by", "odc", r"odc by(?: 1 0)?"),
    ("ogl", "ogl", r"ogl(?: uk)?(?: [123] 0)?"),
    ("ofl-1.1", "ofl", r"(?:sil )?ofl"),
    ("mpl", "mpl", r"mpl"),
    ("mpl-2.0", "mpl", r"mpl ?v?2"),
    ("mpl-2.0", "mplv2", r"mplv2(?: 0)?"),
    ("epl", "epl", r"epl"),
    ("epl-2.0", "epl", r"epl ?v?2"),
    ("artistic", "artistic", r"artistic"),
    ("python-2.0", "psf", r"psf"),
    ("bsd", "bsd", r"bsd"),
    ("apache-2.0", "apache", r"apache ?v?2(?: 0)?"),
    ("apache", "apache", r"apache"),
    ("zlib", "libpng", r"libpng"),
)
GRANT = r"(?:licensed|released|distributed|available|published|provided|offered) under (?:either |both )?(?:of )?(?:the |a |an )?(?:terms of (?:the )?)?"
#: The third is a field such as "License: MIT"; it leaves out German prose such as "die Public License mit".
ID_FORMS = (
    (1.0, r"spdx license identifier {name}"),
    (1.0, r"{name}(?<=spdx license identifier [a-z0-9 ]{{1,80}} (?:or|and|with) {name})"),
    (0.8, r"(?<!(?:public|apache|mit|bsd|isc|software|commons|documentation|the|a|this|die|der|eine|einer|unter) )licen[cs]e {name}"),
    (0.9, GRANT + r"{name}"),
    (0.8, r"(?:subject to|under) the (?:terms|conditions) (?:and conditions )?of (?:the )?{name}"),
    (0.6, r"{name} (?:open source |software |public )?licen[cs]e"),
)

TEXTS = (
    # Sentences of the licences.
    (0.9, "mit-0", "furnished to do so", r"permit persons to whom the software is furnished to do so the software is provided"),
    (0.9, "mit", "permission notice", r"the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    (0.9, "x11", "x consortium", r"the name of the x consortium shall not be used in advertising"),
    (0.9, "boost-1.0", "hereby granted", r"permission is hereby granted free of charge to any person or organization obtaining a copy"),
    (0.9, "isc", "hereby granted", r"permission to use copy modify (?:and or|and|or) distribute this software (?:and its documentation )?for any purpose with or without fee is hereby granted provided that"),
    (0.9, "0bsd", "hereby granted", r"permission to use copy modify (?:and or|and|or) distribute this software for any purpose with or without fee is hereby granted the software is provided"),
    (0.9, "bsd", "redistribution and use", r"redistribution and use in source and binary forms(?: with or without modification)?(?: are permitted)?(?: provided that the following conditions are met)?"),
    (0.9, "bsd-2-clause", "redistributions in binary form", r"redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution this software is provided by"),
    (0.9, "bsd-3-clause", "endorse or promote", r"neither the names? of (?:[^ ]+ ){1,15}may be used to endorse or promote products derived from this software"),
    (0.9, "bsd-3-clause", "endorse or promote", r"the names? of (?:the )?(?:author|contributors|copyright holder)s? may not be used to endorse or promote products derived from this software"),
    (0.9, "bsd-4-clause", "advertising materials", r"all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    (0.9, "bsd-3-clause-clear", "patent rights", r"no express or implied licenses to any party s patent rights are granted by this license"),
    (0.9, "zlib", "held liable", r"in no event will the authors be held liable for any damages arising from the use of this software"),
    (0.9, "zlib", "plainly marked", r"altered source versions must be plainly marked as such"),
    (0.9, "unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    (0.9, "wtfpl", "what the fuck", r"do what the fuck you want to(?: public license)?"),
    (0.9, "beerware", "buy me a beer", r"you can buy me a beer in return"),
    (0.9, "json", "for good", r"the software shall be used for good not evil"),
    (0.9, "apache-2.0", "contributor hereby", r"each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable (?:copyright|patent) license"),
    (0.9, "apache-1.1", "apache software foundation", r"this product includes software developed by the apache software foundation"),
    (0.9, "mpl-2.0", "contributor hereby", r"each contributor hereby grants you a world ?wide royalty free non exclusive license"),
    (0.9, "epl-2.0", "secondary licenses", r"this source code may also be made available under the following secondary licenses"),
    (0.9, "gpl-2.0", "general public", r"this general public license applies to most of the free software foundation"),
    (0.9, "gpl-3.0", "copyleft", r"the gnu general public license is a free copyleft license for software and other kinds of works"),
    (0.9, "agpl-3.0", "copyleft", r"the gnu affero general public license is a free copyleft license for software and other kinds of works"),
    (0.9, "lgpl-2.1", "lesser gpl", r"this is the first released version of the lesser gpl"),
    (0.9, "lgpl-3.0", "lesser", r"this version of the gnu lesser general public license incorporates the terms and conditions of version 3"),
    (0.9, "gfdl", "functional and useful", r"the purpose of this license is to make a manual textbook or other functional and useful document free"),
    (0.9, "artistic", "artistic control", r"the copyright holder maintains some semblance of artistic control"),
    (0.9, "ofl-1.1", "font software", r"the font software may be modified altered or added to"),
    (0.9, "cc0-1.0", "waived all", r"has waived all copyright and related or neighboring rights"),
    (0.9, "public-domain", "public domain", r"(?:dedicated?|released?|placed?) (?:[^ ]+ ){0,6}(?:in|into|to) the public domain"),
    # Headers that files carry.
    (0.9, "mpl-2.0", "source code form", r"this source code form is subject to the terms of the mozilla public license v(?:ersion)? 2 0"),
    (0.9, "mpl-1.1", "contents of this file", r"the contents of this file are subject to the mozilla public license version 1 1"),
    (0.9, "cddl", "contents of this file", r"the contents of this file are subject to the terms of the common development and distribution license"),
    (0.9, "epl-1.0", "accompanying materials", r"this program and the accompanying materials are made available under the terms of the eclipse public license v(?:ersion)? ?1 0"),
    (0.9, "epl-2.0", "accompanying materials", r"this program and the accompanying materials are made available under the terms of the eclipse public license v?(?:ersion)? ?2 0"),
    (0.9, "bsd", "bsd style", r"use of this source code is governed by a bsd style license"),
    (0.9, "mit", "mit style", r"use of this source code is governed by an mit style license"),
    # Links.
    (0.8, "cc-by-nc-nd", "creativecommons", r"creativecommons org licenses by nc nd(?: [1234] [05])?"),
    (0.8, "cc-by-nc-sa", "creativecommons", r"creativecommons org licenses by nc sa(?: [1234] [05])?"),
    (0.8, "cc-by-nc", "creativecommons", r"creativecommons org licenses by nc(?: [1234] [05])?"),
    (0.8, "cc-by-nd", "creativecommons", r"creativecommons org licenses by nd(?: [1234] [05])?"),
    (0.8, "cc-by-sa", "creativecommons", r"creativecommons org licenses by sa(?: [1234] [05])?"),
    (0.8, "cc-by-4.0", "creativecommons", r"creativecommons org licenses by 4 0"),
    (0.8, "cc-by-3.0", "creativecommons", r"creativecommons org licenses by 3 0"),
    (0.8, "cc-by", "creativecommons", r"creativecommons org licenses by"),
    (0.8, "cc0-1.0", "creativecommons", r"creativecommons org publicdomain zero(?: 1 0)?"),
    (0.8, "public-domain", "creativecommons", r"creativecommons org publicdomain mark(?: 1 0)?"),
    (0.8, "apache-2.0", "apache org", r"apache org licenses license 2 0"),
    (0.8, "mit", "opensource org", r"opensource org licen[cs]es? mit"),
    (0.8, "bsd-3-clause", "opensource org", r"opensource org licen[cs]es? bsd 3 clause"),
    (0.8, "bsd-2-clause", "opensource org", r"opensource org licen[cs]es? bsd 2 clause"),
    (0.8, "isc", "opensource org", r"opensource org licen[cs]es? isc"),
    (0.8, "gpl-3.0", "gnu org", r"gnu org licenses gpl 3 0"),
    (0.8, "gpl-2.0", "gnu org", r"gnu org licenses (?:old licenses )?gpl 2 0"),
    (0.8, "lgpl-3.0", "gnu org", r"gnu org licenses lgpl 3 0"),
    (0.8, "lgpl-2.1", "gnu org", r"gnu org licenses (?:old licenses )?lgpl 2 1"),
    (0.8, "agpl-3.0", "gnu org", r"gnu org licenses agpl 3 0"),
    (0.8, "mpl-2.0", "mozilla org", r"mozilla org mpl 2 0"),
    (0.8, "odbl", "opendatacommons", r"opendatacommons org licenses odbl(?: 1 0)?"),
    (0.8, "odc-by", "opendatacommons", r"opendatacommons org licenses by(?: 1 0)?"),
    (0.8, "ofl-1.1", "sil org", r"scripts sil org ofl"),
    # Notices of reserved rights.
    (0.5, "all-rights-reserved", "reserved", r"all (?:other )?rights (?:are )?(?:strictly )?reserved"),
    (0.5, "some-rights-reserved", "reserved", r"some rights (?:are )?reserved"),
    (0.5, "no-rights-reserved", "reserved", r"no rights (?:are )?reserved"),
    (0.5, "all-rights-reserved", "vorbehalten", r"alle rechte vorbehalten"),
    (0.5, "all-rights-reserved", "tous droits", r"tous droits r[^ ]{1,2}serv[^ ]{1,2}s"),
    (0.5, "all-rights-reserved", "derechos reservados", r"todos los derechos reservados"),
    (0.5, "all-rights-reserved", "diritti riservati", r"tutti i diritti (?:sono )?riservati"),
    (0.5, "all-rights-reserved", "direitos reservados", r"todos os direitos reservados"),
    (0.5, "all-rights-reserved", "be reproduced", r"no part of this (?:[^ ]+ ){1,4}may be reproduced"),
    (0.5, "all-rights-reserved", "be reproduced", r"may not be reproduced (?:[^ ]+ ){0,12}without (?:the )?(?:express |prior )*(?:written )?(?:permission|consent)"),
    (0.5, "proprietary", "proprietary", r"(?:proprietary and confidential|confidential and proprietary)"),
    (0.5, "proprietary", "prohibited", r"unauthori[sz]ed (?:copying|reproduction|distribution|use) (?:[^ ]+ ){0,12}prohibited"),
)

#: A text without any of these, in lower case, holds no keyword of NAMES and no phrase.
GATE = (
    "licen", "software", "gpl", "apache", "bsd", "cc0", "wtfpl", "cecill", "datenlizenz", "mulan", "commons", "mozilla", "opensource",
    "redistribution", "plainly", "semblance", "waived", "consortium",
    "reserv", "vorbehalten", "droits", "riservati", "reproduced", "prohibited", "proprietary",
)
#: The same for keywords whose words may stand apart by any signs: the first word, and a pattern for both.
GATE_PAIRS = (
    ("cc", r"cc[\x00-\x2F\x3A-\x60\x7B-\x7F]+by"),
    ("public", r"public[\x00-\x2F\x3A-\x60\x7B-\x7F]+domain"),
    ("hereby", r"hereby[\x00-\x2F\x3A-\x60\x7B-\x7F]+granted"),
    ("attribution", r"no[\x00-\x2F\x3A-\x60\x7B-\x7F]+attribution"),
    ("permission", r"permission[\x00-\x2F\x3A-\x60\x7B-\x7F]+(?:to|notice)"),
    ("under", r"(?:released|distributed|available|published|provided|offered)[\x00-\x2F\x3A-\x60\x7B-\x7F]+under"),
    ("under", r"under[\x00-\x2F\x3A-\x60\x7B-\x7F]+the[\x00-\x2F\x3A-\x60\x7B-\x7F]+(?:terms|conditions)"),
    ("subject", r"subject[\x00-\x2F\x3A-\x60\x7B-\x7F]+to[\x00-\x2F\x3A-\x60\x7B-\x7F]+the"),
    ("scripts", r"scripts[\x00-\x2F\x3A-\x60\x7B-\x7F]+sil"),
    ("rail", r"open[\x00-\x2F\x3A-\x60\x7B-\x7F]*rail"),
    ("mit", r"mit[\x00-\x2F\x3A-\x60\x7B-\x7F]+x11"),
    ("beer", r"beer(?:ware|[\x00-\x2F\x3A-\x60\x7B-\x7F]+(?:ware|in))"),
    ("fuck", r"what[\x00-\x2F\x3A-\x60\x7B-\x7F]+the[\x00-\x2F\x3A-\x60\x7B-\x7F]+fuck"),
)
