"""Templates of common licence notices, used to train the licence classifier and validate its predictions."""

# Maps each family to its notices as (keyword, text). The texts are the licences' standard notices, opening
# sentences and common short forms. A paragraph must contain the keyword to match that notice.
NOTICES = {
    "Apache": (
        ("apache", "Licensed under the Apache License, Version 2.0."),
        ("apache", "Apache License, Version 2.0"),
        ("apache", "Released under the Apache 2.0 license."),
        ("apache", "SPDX-License-Identifier: Apache-2.0"),
        (
            "apache",
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
            "compliance with the License. You may obtain a copy of the License at",
        ),
    ),
    "MIT": (
        ("mit", "Released under the MIT License."),
        ("mit", "This project is licensed under the terms of the MIT license."),
        ("mit", "The MIT License (MIT)"),
        ("mit", "SPDX-License-Identifier: MIT"),
        (
            "hereby",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction',
        ),
    ),
    "BSD": (
        ("bsd", "Distributed under the BSD 3-Clause License."),
        ("bsd", "Licensed under the BSD 2-Clause License."),
        ("bsd", "Use of this source code is governed by a BSD-style license"),
        ("bsd", "SPDX-License-Identifier: BSD-3-Clause"),
        (
            "redistribution",
            "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met",
        ),
    ),
    "ISC": (
        ("isc", "Licensed under the ISC License."),
        ("isc", "SPDX-License-Identifier: ISC"),
        (
            "hereby",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted",
        ),
    ),
    "GPL": (
        (
            "gnu",
            "This work is licensed under the GNU General Public License, version 3.",
        ),
        ("gnu", "GNU General Public License, version 2"),
        ("gpl", "Licensed under the GNU GPL."),
        ("gpl", "SPDX-License-Identifier: GPL-3.0-or-later"),
        (
            "gnu",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation",
        ),
    ),
    "LGPL": (
        (
            "lesser",
            "Licensed under the GNU Lesser General Public License, version 2.1.",
        ),
        ("lgpl", "SPDX-License-Identifier: LGPL-3.0-or-later"),
        (
            "lesser",
            "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
            "Lesser General Public License as published by the Free Software Foundation",
        ),
    ),
    "AGPL": (
        ("affero", "Licensed under the GNU Affero General Public License, version 3."),
        ("agpl", "SPDX-License-Identifier: AGPL-3.0-or-later"),
        (
            "affero",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "Affero General Public License as published by the Free Software Foundation",
        ),
    ),
    "MPL": (
        ("mozilla", "Licensed under the Mozilla Public License 2.0."),
        (
            "mozilla",
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
        ("mpl", "SPDX-License-Identifier: MPL-2.0"),
    ),
    "CC-BY": (
        ("cc", "Licensed under CC BY 4.0."),
        (
            "commons",
            "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        ),
    ),
    "CC-BY-SA": (
        ("cc", "Licensed under CC BY-SA 4.0."),
        (
            "sharealike",
            "Text is available under the Creative Commons Attribution-ShareAlike License.",
        ),
        (
            "sharealike",
            "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        ),
    ),
    "CC-BY-ND": (
        ("cc", "Licensed under CC BY-ND 4.0."),
        (
            "noderivatives",
            "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        ),
    ),
    "CC-BY-NC": (
        ("nc", "Licensed under CC BY-NC 4.0."),
        ("nc", "Licensed under CC BY-NC-SA 4.0."),
        ("nc", "Licensed under CC BY-NC-ND 4.0."),
        (
            "noncommercial",
            "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        ),
    ),
    "public-domain": (
        ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
        ("dedicated", "This work is dedicated to the public domain."),
        (
            "unencumbered",
            "This is free and unencumbered software released into the public domain.",
        ),
    ),
    "proprietary": (
        ("reserved", "All rights reserved."),
        ("vorbehalten", "Alle Rechte vorbehalten."),
        ("droits", "Tous droits réservés."),
        ("reservados", "Todos los derechos reservados."),
        (
            "reproduced",
            "No part of this publication may be reproduced without prior written permission.",
        ),
    ),
}

# Hard negatives for the unknown class: sentences that share words with notices but name none of the families.
LOOKALIKES = (
    "You need a license to drive a car in most countries.",
    "The restaurant is licensed under the liquor act.",
    "Licensed under the terms of your agreement with the vendor.",
    "This product is released under a commercial license.",
    "Distributed under the Artistic License, version 2.0.",
    "Licensed under the Eclipse Public License 2.0.",
    "SPDX-License-Identifier: Zlib",
    "See the license file for details.",
    "She studied physics at MIT and later taught there.",
    "Wir fahren mit der Bahn und mit dem Bus.",
    "The Apache web server listens on port 80, as in version 2.0.",
    "The gnu is a large antelope of the African plains.",
    "The park is open to the general public free of charge.",
    "Mozilla released a new version of its browser.",
    "BSD systems ship with a different version of this tool.",
    "The House of Commons debated the rights of creative workers.",
    "Please cc me on the reply by 4 o'clock.",
    "All seats are reserved, and all guests have the same rights.",
    "Permission is granted to leave the room.",
    "The redistribution of wealth takes many forms.",
    "This work is dedicated to my parents.",
    "The prisoner was released under the terms of the treaty.",
)
