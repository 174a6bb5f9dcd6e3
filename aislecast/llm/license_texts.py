"""Standard text templates for common public licences and notices, labelled by SPDX identifier where one exists."""

_GNU_FAMILIES = {"GPL": "General", "LGPL": "Lesser General", "AGPL": "Affero General"}
_GNU_VERSIONS = (
    ("GPL", "2"),
    ("GPL", "3"),
    ("LGPL", "2.1"),
    ("LGPL", "3"),
    ("AGPL", "3"),
)
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""


def _gnu_notices(family: str, version: str) -> list[tuple[str, str]]:
    spdx_id = f"{family}-{float(version)}"
    title = f"GNU {_GNU_FAMILIES[family]} Public License"
    return [
        (spdx_id, f"licensed under the {title}, version {version}"),
        (
            spdx_id,
            f"""is free software: you can redistribute it and/or modify it under the terms of the {title} as
            published by the Free Software Foundation, either version {version} of the License""",
        ),
    ]


def _cc_notices(variant: str) -> list[tuple[str, str]]:
    spdx_id = f"CC-{variant}-4.0"
    title = "-".join(_CC_TERMS[term] for term in variant.split("-"))
    return [
        (spdx_id, f"licensed under CC {variant} 4.0"),
        (spdx_id, f"Creative Commons {title} 4.0 International"),
    ]


STANDARD_TEMPLATES = (
    ("MIT", "released under the MIT License"),
    ("MIT", "licensed under the MIT License"),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.""",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "Apache-2.0",
        """Apache License Version 2.0, January 2004
        Terms and conditions for use, reproduction, and distribution""",
    ),
    ("BSD-2-Clause", _BSD_CONDITIONS),
    (
        "BSD-3-Clause",
        _BSD_CONDITIONS
        + """ Neither the name of the copyright holder nor the names of its contributors
        may be used to endorse or promote products derived from this software without specific prior written
        permission.""",
    ),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("All-Rights-Reserved", "All rights reserved"),
    *(
        notice
        for family, version in _GNU_VERSIONS
        for notice in _gnu_notices(family, version)
    ),
    *(notice for variant in _CC_VARIANTS for notice in _cc_notices(variant)),
)
