"""Wording of common licenses, with markup for what may be missing or differ."""

#: Names that mark a license wherever they stand, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

WARRANTY = """
the software is provided "as is", without warranty of any kind, express or implied, including but not limited to
the warranties of merchantability, fitness for a particular purpose and noninfringement. in no event shall the
<<any 12>> be liable for any claim, damages or other liability, whether in an action of contract, tort or
otherwise, arising from, out of or in connection with the software or the use or other dealings in the software
"""

BSD_START = """
redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: <<any 1>> redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. <<any 1>> redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution.
"""

BSD_END = """
this software is provided by <<any 12>> "as is" and any express or implied warranties, including, but not limited to,
the implied warranties of merchantability and fitness for a particular purpose are disclaimed.
"""

#: License identifiers and templates. Short notices stand beside full texts.
TEMPLATES = [
    ("mit", "released under the mit license"),
    ("mit", "licensed under the <<optional>>terms of the <<end>>mit license"),
    (
        "mit",
        "permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files <<optional>>(the software)<<end>>, to deal in the software without restriction, including"
        " without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies"
        " of the software, and to permit persons to whom the software is furnished to do so, subject to the following"
        " conditions: the above copyright notice and this permission notice <<optional>>(including the next paragraph)"
        "<<end>> shall be included in all copies or substantial portions of the software. " + WARRANTY,
    ),
    ("apache-2.0", "licensed under the apache license, version 2.0"),
    (
        "apache-2.0",
        "you may not use this file except in compliance with the license. you may obtain a copy of the license at"
        " <<any 8>> unless required by applicable law or agreed to in writing, software distributed under the license"
        " is distributed on an as is basis, without warranties or conditions of any kind, either express or implied",
    ),
    ("gpl-3.0", "licensed under the <<optional>>terms of the <<end>><<optional>>gnu <<end>>general public license, version 3"),
    (
        "gpl-3.0",
        "you can redistribute it and/or modify it under the terms of the gnu general public license as published by the"
        " free software foundation, either version 3 of the license, or (at your option) any later version",
    ),
    (
        "gpl-2.0",
        "you can redistribute it and/or modify it under the terms of the gnu general public license as published by the"
        " free software foundation; either version 2 of the license, or (at your option) any later version",
    ),
    ("bsd-2-clause", BSD_START + BSD_END),
    (
        "bsd-3-clause",
        BSD_START + "<<any 1>> neither the name of <<any 12>> may be used to endorse or promote products derived from this"
        " software without specific prior written permission. " + BSD_END,
    ),
    (
        "isc",
        "permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    ("cc-by-nc-4.0", "licensed under <<optional>>a <<end>><<optional>>creative commons <<end>>cc by-nc 4.0"),
    ("cc-by-nc-4.0", "creative commons attribution-noncommercial 4.0"),
    ("cc-by-4.0", "licensed under <<optional>>a <<end>><<optional>>creative commons <<end>>cc by 4.0"),
    ("cc-by-4.0", "creative commons attribution 4.0"),
    ("all-rights-reserved", "all rights reserved"),
]
