"""Notices and passages of common licenses, by SPDX name.

A long license stands by passages of its text, so copies that lost a part are
found too. Each passage holds words that related licenses lack, at least four
words from its ends; a version number there tells versions apart. Passages
share few lengths, as every length has windows of its own.
"""

from __future__ import annotations

LICENSES: dict[str, tuple[str, ...]] = {
    "0BSD": (
        "SPDX-License-Identifier: 0BSD",
        "for any purpose with or without fee is hereby granted. THE SOFTWARE IS PROVIDED \"AS IS\" AND "
        "THE AUTHOR DISCLAIMS",
    ),
    "AGPL-3.0": (
        "under the GNU Affero General Public License",
        "terms of the GNU Affero General Public License",
        "Affero General Public License Version 3, 19",
        "under the AGPL v3",
        "under the AGPL version 3",
        "licensed under the AGPLv3",
        "released under the AGPLv3",
        "SPDX-License-Identifier: AGPL-3",
    ),
    "Apache-2.0": (
        "under the Apache License, Version 2.0",
        "under the Apache License 2.0",
        "under the Apache 2.0 license",
        "Apache License Version 2.0, January 2004",
        "www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
        "each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, "
        "royalty-free, irrevocable copyright license to reproduce",
        "You must cause any modified files to carry prominent notices stating that You changed the "
        "files; and You must retain",
    ),
    "BSD": (
        "under the BSD license",
        "under a BSD license",
        "under a BSD-style license",
    ),
    "BSD-2-Clause": (
        "BSD 2-Clause License",
        "2-clause BSD license",
        "under the Simplified BSD License",
        "SPDX-License-Identifier: BSD-2",
        "provided with the distribution. THIS SOFTWARE IS PROVIDED",
    ),
    "BSD-3-Clause": (
        "BSD 3-Clause License",
        "3-clause BSD license",
        "under the New BSD License",
        "under the Modified BSD License",
        "SPDX-License-Identifier: BSD-3",
        "nor the names of its contributors may be used to endorse or promote products derived from "
        "this software without specific",
        "The name of the author may not be used to endorse or promote products derived from "
        "this software without specific",
    ),
    "BSL-1.0": (
        "Boost Software License, Version 1.0",
        "Boost Software License - Version 1.0",
        "SPDX-License-Identifier: BSL-1.0",
    ),
    "CC-BY-3.0": (
        "under CC BY 3.0",
        "Commons Attribution 3.0 Unported",
        "creativecommons.org/licenses/by/3.0",
    ),
    "CC-BY-4.0": (
        "under CC BY 4.0",
        "Commons Attribution 4.0 International",
        "creativecommons.org/licenses/by/4.0",
    ),
    "CC-BY-NC-4.0": (
        "under CC BY-NC 4.0",
        "Attribution-NonCommercial 4.0 International",
        "creativecommons.org/licenses/by-nc/4.0",
    ),
    "CC-BY-NC-ND-4.0": (
        "under CC BY-NC-ND 4.0",
        "Attribution-NonCommercial-NoDerivatives 4.0 International",
        "creativecommons.org/licenses/by-nc-nd/4.0",
    ),
    "CC-BY-NC-SA-4.0": (
        "under CC BY-NC-SA 4.0",
        "Attribution-NonCommercial-ShareAlike 4.0 International",
        "creativecommons.org/licenses/by-nc-sa/4.0",
    ),
    "CC-BY-ND-4.0": (
        "under CC BY-ND 4.0",
        "Attribution-NoDerivatives 4.0 International",
        "creativecommons.org/licenses/by-nd/4.0",
    ),
    "CC-BY-SA-3.0": (
        "under CC BY-SA 3.0",
        "Attribution-ShareAlike 3.0 Unported",
        "creativecommons.org/licenses/by-sa/3.0",
    ),
    "CC-BY-SA-4.0": (
        "under CC BY-SA 4.0",
        "Attribution-ShareAlike 4.0 International",
        "creativecommons.org/licenses/by-sa/4.0",
    ),
    "CC0-1.0": (
        "CC0 1.0 Universal",
        "creativecommons.org/publicdomain/zero/1.0",
        "SPDX-License-Identifier: CC0-1.0",
    ),
    "EPL-2.0": (
        "Eclipse Public License 2.0",
        "Eclipse Public License v2.0",
        "Eclipse Public License v. 2.0",
        "Eclipse Public License - v 2.0",
        "Eclipse Public License, version 2.0",
        "SPDX-License-Identifier: EPL-2.0",
    ),
    "GFDL-1.2": ("GNU Free Documentation License, Version 1.2",),
    "GFDL-1.3": ("GNU Free Documentation License, Version 1.3",),
    "GPL-2.0": (
        "under the GNU General Public License, version 2",
        "of the GNU General Public License, version 2",
        "GNU General Public License Version 2, June",
        "GNU General Public License v2",
        "under the GPL v2",
        "under the GPL version 2",
        "under the GNU GPL v2",
        "under the GNU GPL version 2",
        "licensed under the GPLv2",
        "released under the GPLv2",
        "SPDX-License-Identifier: GPL-2",
        "terms of the GNU General Public License as published by the Free Software Foundation; "
        "either version 2 of the License",
    ),
    "GPL-3.0": (
        "under the GNU General Public License, version 3",
        "of the GNU General Public License, version 3",
        "GNU General Public License Version 3, 29",
        "GNU General Public License v3",
        "under the GPL v3",
        "under the GPL version 3",
        "under the GNU GPL v3",
        "under the GNU GPL version 3",
        "licensed under the GPLv3",
        "released under the GPLv3",
        "SPDX-License-Identifier: GPL-3",
        "terms of the GNU General Public License as published by the Free Software Foundation, "
        "either version 3 of the License",
    ),
    "ISC": (
        "under the ISC license",
        "ISC License Copyright (c)",
        "SPDX-License-Identifier: ISC",
        "with or without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all",
    ),
    "LGPL-2.0": ("GNU Library General Public License",),
    "LGPL-2.1": (
        "licensed under the GNU Lesser General Public License, version 2.1",
        "terms of the GNU Lesser General Public License, version 2.1",
        "General Public License Version 2.1, February",
        "Lesser General Public License v2.1",
        "under the LGPL 2.1",
        "under the LGPL v2.1",
        "under the LGPL version 2.1",
        "under the LGPLv2.1",
        "SPDX-License-Identifier: LGPL-2.1",
        "of the GNU Lesser General Public License as published by the Free Software Foundation; "
        "either version 2.1 of the",
    ),
    "LGPL-3.0": (
        "Lesser General Public License, version 3",
        "Lesser General Public License v3",
        "under the LGPL v3",
        "under the LGPL version 3",
        "licensed under the LGPLv3",
        "released under the LGPLv3",
        "SPDX-License-Identifier: LGPL-3",
        "of the GNU Lesser General Public License as published by the Free Software Foundation, "
        "either version 3 of the License",
    ),
    "MIT": (
        "under the MIT License",
        "under an MIT license",
        "The MIT License (MIT)",
        "MIT License Copyright (c)",
        "SPDX-License-Identifier: MIT",
        "conditions: The above copyright notice and this permission notice shall be included in all "
        "copies or substantial portions of the",
        "shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS "
        "PROVIDED \"AS IS\", WITHOUT WARRANTY",
    ),
    "MPL-1.1": (
        "Mozilla Public License Version 1.1",
        "SPDX-License-Identifier: MPL-1.1",
    ),
    "MPL-2.0": (
        "Mozilla Public License 2.0",
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License, version 2.0",
        "under the MPL 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain",
        "SPDX-License-Identifier: Unlicense",
    ),
    "WTFPL": ("WHAT THE FUCK YOU WANT TO PUBLIC LICENSE",),
    "Zlib": (
        "under the zlib license",
        "SPDX-License-Identifier: Zlib",
        "This notice may not be removed or altered from any source",
    ),
}
