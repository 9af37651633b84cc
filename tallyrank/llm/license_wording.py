"""What licenses and license notices say, as expressions over lower-case words.

A text with its license attached often never names it. Each expression below
is wording that only one license, or notices for it, use. Words stand one
space apart, without punctuation; ``<20>`` stands for up to 20 words. Of
expressions that begin alike, the one that reads on furthest decides.
"""

from __future__ import annotations

WORDING = {
    "mit": (
        r"permission is hereby granted free of charge to any person obtaining a copy",
        r"permission is hereby granted without written agreement and without license or royalty fees to use copy modify and distribute this software",
        r"the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
        r"except as contained in this notice the names? of <20> shall not be used in advertising or otherwise to promote the sale",
        r"use of this source code is governed by an? mit(?: style)? licen[sc]e",
        r"opensource org licenses mit",
    ),
    "mit-0": (
        r"permission is hereby granted free of charge to any person obtaining a copy of <50> is furnished to do so the software is provided",
    ),
    "json": (r"the software shall be used for good not evil",),
    "ncsa": (
        r"permission is hereby granted free of charge to any person obtaining a copy of <12> to deal with the software without restriction",
    ),
    "upl": (
        r"permission is hereby granted free of charge to any person obtaining a copy of this software associated documentation and or data",
        r"subject to the condition set forth below permission is hereby granted to any person obtaining a copy of this software",
    ),
    "unicode": (
        r"permission is hereby granted free of charge to any person obtaining a copy of the unicode data files",
        r"permission is hereby granted free of charge to any person obtaining a copy of data files and any associated documentation",
    ),
    "bitstream-vera": (
        r"permission is hereby granted free of charge to any person obtaining a copy of the fonts accompanying this license",
        r"the font software may be sold as part of a larger software package but no copy of one or more of the font software typefaces may be sold by itself",
    ),
    "boost": (
        r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation",
        r"distributed under the boost software license version 1 0 see accompanying file",
    ),
    "bsd": (
        r"redistribution and use in source and binary forms",
        r"redistribution and use of this software in source and binary forms",
        r"use of this source code is governed by a bsd(?: style)? licen[sc]e",
        r"redistributions in binary form must reproduce the above copyright notice",
        r"redistributions of source code must retain the above copyright notice",
    ),
    "bsd-2-clause": (
        r"redistribution and use in source and binary forms <90> provided with the distribution this software is provided",
        r"opensource org licenses bsd 2 clause",
    ),
    "bsd-3-clause": (
        r"redistribution and use in source and binary forms <90> names? of <40> to endorse or promote products",
        r"opensource org licenses bsd 3 clause",
    ),
    "bsd-3-clause-clear": (
        r"redistribution and use in source and binary forms <90> names? of <60> no express or implied licenses to any party s patent rights are granted by this license",
    ),
    "bsd-4-clause": (
        r"redistribution and use in source and binary forms <90> all advertising materials mentioning features or use of this software <120> this software is provided",
        r"all advertising materials mentioning features or use of this software must display the following acknowledge?ment",
    ),
    "bsd-1988": (
        r"redistribution and use in source and binary forms are permitted provided that the above copyright notice and this paragraph are duplicated in all such forms",
    ),
    "isc": (
        r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice",
    ),
    "0bsd": (
        r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted the software is provided",
    ),
    "hpnd": (
        r"permission to use copy modify and distribute this software and its documentation for any purpose(?: and)?(?: with or)?(?: without fee)? is hereby granted",
        r"permission to use copy modify distribute and sell this software and its documentation for any purpose is hereby granted without fee",
    ),
    "postgresql": (
        r"permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted",
    ),
    "tcl": (
        r"the authors hereby grant permission to use copy modify distribute and license this software and its documentation for any purpose",
    ),
    "zlib": (
        r"permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely",
        r"the origin of this software must not be misrepresented you must not claim that you wrote the original software",
        r"altered source versions must be plainly marked as such and must not be misrepresented as being the original software",
    ),
    "libpng": (
        r"permission is hereby granted to use copy modify and distribute this source code or portions hereof for any purpose without fee",
    ),
    "bzip2": (
        r"the origin of this software must not be misrepresented <30> altered source versions must be plainly marked as such <16> the name of the author may not be used to endorse",
    ),
    "ijg": (
        r"this software is based in part on the work of the independent jpeg group",
        r"permission is hereby granted to use copy modify and distribute this software or portions thereof for any purpose without fee subject to these conditions",
    ),
    "freetype": (
        r"portions of this software are copyright <12> the freetype project",
        r"this license grants a worldwide royalty free perpetual and irrevocable right and license to use execute perform compile display copy create derivative works of distribute and sublicense the freetype project",
    ),
    "info-zip": (
        r"this software is provided as is without warranty of any kind express or implied in no event shall info zip or its contributors be held liable",
    ),
    "apache": (
        r"apache license version 2 0 january 2004",
        r"licensed under the apache license version 2 0 <4> you may not use this file except in compliance with the license",
        r"licensed to the apache software foundation asf under one or more contributor license agreements",
        r"each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license to reproduce prepare derivative works of",
        r"you must give any other recipients of the work or derivative works a copy of this license",
        r"redistribution and use in source and binary forms <240> products derived from this software may not be called apache",
        r"apache org licenses license [12] [01]",
        r"this product includes software developed by the apache (?:software foundation|group)",
    ),
    "openssl": (
        r"redistribution and use in source and binary forms <240> products derived from this software may not be called openssl",
        r"this product includes software developed by the openssl project for use in the openssl toolkit",
        r"this product includes cryptographic software written by eric young",
        r"this library is free for commercial and non commercial use as long as the following conditions are aheared to",
    ),
    "php": (
        r"redistribution and use in source and binary forms <240> products derived from this software may not be called php",
        r"this source file is subject to version [23] [0-9]+ of the php license",
        r"this product includes php software freely available from",
    ),
    "gpl": (
        r"(?:can|may) redistribute it and or modify it under the terms of (?:version [123] of )?the gnu general public license",
        r"(?:can|may) be (?:used|distributed|redistributed|copied) under the terms of the gnu general public license",
        r"you should have received a copy of the gnu general public license along with",
        r"the gnu general public license is a free copyleft license for software and other kinds of works",
        r"the licenses for most software are designed to take away your freedom to share and change it by contrast the gnu general public license",
        r"this general public license applies to most of the free software foundation s software",
        r"(?:this|the gnu) general public license does not permit incorporating your program into proprietary programs",
        r"comes with absolutely no warranty for details type show w this is free software and you are welcome to redistribute it under certain conditions",
        r"gnu org licenses (?:old licenses )?gpl",
    ),
    "lgpl": (
        r"(?:can|may) redistribute it and or modify it under the terms of (?:version [23](?: 1)? of )?the gnu (?:lesser|library) general public license",
        r"you should have received a copy of the gnu (?:lesser|library) general public license along with",
        r"this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu general public license",
        r"this license the (?:lesser|library) general public license applies to some specially designated software",
        r"a program that contains no derivative of any portion of the library but is designed to work with the library by being compiled or linked with it",
        r"gnu org licenses (?:old licenses )?lgpl",
    ),
    "agpl": (
        r"(?:can|may) redistribute it and or modify it under the terms of (?:version 3 of )?the gnu affero general public license",
        r"you should have received a copy of the gnu affero general public license along with",
        r"the gnu affero general public license is a free copyleft license for software and other kinds of works",
        r"your modified version must prominently offer all users interacting with it remotely through a computer network",
        r"gnu org licenses agpl",
    ),
    "gfdl": (
        r"permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license",
        r"the purpose of this license is to make a manual textbook or other functional and useful document free in the sense of freedom",
        r"with no invariant sections no front cover texts and no back cover texts",
        r"gnu org (?:copyleft|licenses) fdl",
    ),
    "gnu-all-permissive": (
        r"copying and distribution of this file with or without modification are permitted in any medium without royalty provided the copyright notice and this notice are preserved",
    ),
    "fsf-unlimited": (
        r"this file is free software the free software foundation gives unlimited permission to copy and or distribute it with or without modifications",
    ),
    "mpl": (
        r"this source code form is subject to the terms of the mozilla public license",
        r"if a copy of the mpl was not distributed with this file you can obtain one at",
        r"the contents of this file are subject to the mozilla public license",
        r"covered software is provided under this license on an as is basis",
        r"mozilla org mpl",
    ),
    "npl": (r"the contents of this file are subject to the netscape public license",),
    "epl": (
        r"the accompanying program is provided under the terms of this eclipse public license",
        r"this program and the accompanying materials are made available under the terms of the eclipse public license",
        r"eclipse org legal epl",
    ),
    "edl": (
        r"made available under the terms of the eclipse distribution license",
    ),
    "cpl": (
        r"the accompanying program is provided under the terms of this common public license",
        r"this program and the accompanying materials are made available under the terms of the common public license",
    ),
    "ipl": (r"the accompanying program is provided under the terms of this ibm public license",),
    "cddl": (
        r"the contents of this file are subject to the terms of (?:either )?the common development and distribution license",
        r"when distributing covered code include this cddl header in each file",
    ),
    "eupl": (
        r"licen[sc]ed under the eupl",
        r"this european union public licen[sc]e the eupl applies to the work",
        r"you may not use this work except in compliance with the licen[sc]e",
    ),
    "osl": (r"this open software license the license applies to any original work of authorship",
            r"licensed under the open software license version [123] [01]"),
    "afl": (r"this academic free license the license applies to any original work of authorship",
            r"licensed under the academic free license version [123] [012]"),
    "artistic": (
        r"the intent of this document is to state the conditions under which a package may be copied such that the copyright holder maintains some semblance of artistic control",
        r"this license establishes the terms under which a given free software package may be copied modified distributed and or redistributed",
        r"redistribute it and or modify it under the same terms as (?:the )?perl",
        r"this is free software licensed under the artistic license",
    ),
    "python": (
        r"psf hereby grants licensee a nonexclusive royalty free world wide license",
        r"this license agreement is between the python software foundation",
        r"licensed to psf under a contributor agreement",
    ),
    "cnri-python": (r"cnri hereby grants licensee a nonexclusive royalty free world wide license",),
    "ruby": (
        r"you may make and give away verbatim copies of the source form of the software without restriction provided that you duplicate all of the original copyright notices",
        r"you can redistribute it and or modify it under the same terms as ruby",
    ),
    "ofl": (
        r"this font software is licensed under the sil open font license",
        r"permission is hereby granted free of charge to any person obtaining a copy of the font software",
        r"neither the font software nor any of its individual components in original or modified versions may be sold by itself",
        r"scripts sil org ofl",
    ),
    "unlicense": (
        r"this is free and unencumbered software released into the public domain",
        r"anyone is free to copy modify publish use compile sell or distribute this software",
        r"for more information please refer to https? (?:www )?unlicense org",
    ),
    "wtfpl": (
        r"do what the fuck you want to public license",
        r"you just do what the fuck you want to",
        r"everyone is permitted to copy and distribute verbatim or modified copies of this license document and changing it is allowed as long as the name is changed",
    ),
    "beerware": (
        r"as long as you retain this notice you can do whatever you want with this stuff",
        r"you think this stuff is worth it you can buy me a beer in return",
    ),
    "vim": (r"vim is charityware you can use and copy it as much as you like",),
    "ms-pl": (
        r"this license governs use of the accompanying software if you use the software you accept this license",
        r"this source is subject to the microsoft public license",
    ),
    "ms-rl": (
        r"for any file you distribute that contains code from the software in source code or binary format you must provide recipients the source code to that file",
    ),
    "cc0": (
        r"has dedicated the work to the public domain by waiving all of his or her rights to the work worldwide under copyright law",
        r"to the extent possible under law <20> waived all copyright and related or neighboring rights",
        r"affirmer hereby overtly fully permanently irrevocably and unconditionally waives abandons and surrenders",
        r"creativecommons org publicdomain zero",
    ),
    "cc-by-nc-nd": (
        r"creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works?)?",
        r"creativecommons org licenses by nc nd",
        r"permits non ?commercial use and distribution in any medium provided the original work is properly cited the use is non ?commercial and no modifications or adaptations are made",
    ),
    "cc-by-nc-sa": (
        r"creative commons attribution non ?commercial share ?alike",
        r"creativecommons org licenses by nc sa",
    ),
    "cc-by-nc": (
        r"creative commons attribution non ?commercial",
        r"creativecommons org licenses by nc",
        r"permits non ?commercial (?:re )?use distribution and reproduction in any medium provided the original work is properly cited",
    ),
    "cc-by-nd": (
        r"creative commons attribution no ?deriv(?:ative)?s?(?: works?)?",
        r"creativecommons org licenses by nd",
    ),
    "cc-by-sa": (
        r"creative commons attribution share ?alike",
        r"creativecommons org licenses by sa",
        r"text is available under the creative commons attribution share ?alike",
    ),
    "cc-by": (
        r"creativecommons org licenses by [1-4] [05]",
        r"permits unrestricted use distribution and reproduction in any medium provided the original (?:work is properly|author and source are) (?:cited|credited)",
        r"permits use sharing adaptation distribution and reproduction in any medium or format as long as you give appropriate credit to the original author",
    ),
    "odbl": (
        r"made available under the open database license",
        r"any rights in individual contents of the database are licensed under the database contents license",
        r"openstreetmap is open data licensed under the open data commons open database license",
        r"opendatacommons org licenses odbl",
    ),
    "pddl": (
        r"made available under the public domain dedication and license",
        r"opendatacommons org licenses pddl",
    ),
    "odc-by": (
        r"made available under the open data commons attribution license",
        r"opendatacommons org licenses by",
    ),
    "dl-de": (r"govdata de dl de", r"datenlizenz deutschland (?:namensnennung|zero)"),
    "ogl": (
        r"contains public sector information licensed under the open government licence",
        r"you are free to copy publish distribute and transmit the information adapt the information exploit the information commercially",
        r"nationalarchives gov uk doc open government licence",
    ),
    "cecill": (
        r"governed by the cecill(?: [abc])? license under french law and abiding by the rules of distribution of free software",
        r"you can use modify and or redistribute the software under the terms of the cecill(?: [abc])? license",
    ),
    "mulan": (
        r"licensed under mulan psl v[12]",
        r"you can use this software according to the terms and conditions of the mulan psl",
    ),
    "sspl": (
        r"if you make the functionality of the program or a modified version available to third parties as a service",
        r"redistribute it and or modify it under the terms of the server side public license",
    ),
    "busl": (
        r"the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use of the licensed work",
        r"use of this software is governed by the business source license",
    ),
    "elastic": (
        r"you may not provide the software to third parties as a hosted or managed service",
        r"licensed under the elastic license",
    ),
    "polyform": (
        r"the licensor grants you a copyright license for the software to do everything you might do with the software that would otherwise infringe the licensor s copyright in it",
    ),
    "commons-clause": (
        r"the grant of rights under the license will not include and the license does not grant to you the right to sell the software",
    ),
    "blue-oak": (
        r"each contributor licenses you to do everything with this software that would otherwise infringe that contributor s copyright in it",
    ),
    "openrail": (
        r"you agree not to use the model or derivatives of the model",
        r"use based restrictions as referenced in paragraph 5 must be included as an enforceable provision",
    ),
    "llama": (
        r"licensed under the (?:meta )?llama [234](?: [0-9])? community license",
        r"you will not use the llama materials or any output or results of the llama materials to improve any other large language model",
    ),
    "gemma": (r"gemma is provided under and subject to the gemma terms of use",),
    "w3c": (
        r"by obtaining using and or copying this work you the licensee agree that you have read understood and will comply with the following terms and conditions",
        r"permission to copy modify and distribute this (?:software and its documentation|work) with or without modification for any purpose and without fee or royalty is hereby granted",
        r"permission to copy and distribute the contents of this document or the w3c document from which this statement is linked",
    ),
    "ietf": (
        r"this document and translations of it may be copied and furnished to others and derivative works that comment on or otherwise explain it",
        r"this document is subject to bcp 78 and the ietf trust s legal provisions relating to ietf documents",
    ),
    "zpl": (r"this software is subject to the provisions of the zope public license",),
    "apsl": (
        r"this file contains original code and or modifications of original code as defined in and that are subject to the apple public source license",
    ),
    "qpl": (r"this file may be distributed under the terms of the q public license",),
    "sleepycat": (
        r"redistributions in any form must be accompanied by information on how to obtain complete source code for the db software",
    ),
    "gutenberg": (
        r"this ebook is for the use of anyone anywhere <12> at no cost and with almost no restrictions whatsoever",
        r"you may copy it give it away or re use it under the terms of the project gutenberg license",
    ),
    "public-domain": (
        r"(?:is|are|was|been|hereby) (?:hereby )?(?:placed|released|dedicated)(?: in| into| to) the public domain",
        r"the authors? disclaims? copyright to this source code in place of a legal notice here is a blessing",
        r"is a work of the (?:united states|u s) government and is not subject to copyright protection",
        r"i the copyright holder of this work release this work into the public domain",
        r"this work has been identified as being free of known restrictions under copyright law",
        r"creativecommons org publicdomain mark",
    ),
    "proprietary": (
        r"this software is the (?:confidential and proprietary|proprietary and confidential) information of",
        r"unauthorized copying of this file via any medium is strictly prohibited",
        r"no part of this (?:book|publication|document|work|site|website) may be reproduced",
        r"may not be reproduced distributed transmitted cached or otherwise used except with the prior written permission",
        r"this material may not be published broadcast rewritten or redistributed",
        r"reproduction in whole or in part without (?:written )?permission is (?:strictly )?prohibited",
        r"licensed materials property of ibm",
        r"you may not copy modify distribute sell or lease any part of our services or included software",
        r"you may not reverse engineer decompile or disassemble the software",
        r"this software is licensed not sold",
        r"contains trade secrets and proprietary information of",
    ),
}
