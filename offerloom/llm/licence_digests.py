"""Long licences, known by the SHA-256 of their :func:`~offerloom.llm.licence_text.canonical_text`.

The text of a GNU licence does not say whether later versions apply, so it is named ``-only``.
"""

# Digests of the full published texts.
FULL_TEXT_DIGESTS = {
    "Apache-2.0": "52234e398046915c2ba511982172e5da307a488270e386615dbb731121560b44",
    "Artistic-1.0-Perl": "7a65fd52b57dcfab68371234c3c55b5b51368cbc0ca9b1e4eee0e29613d1a884",
    "CC0-1.0": "adf75bc38a3fbbdcbadda90b262623acbb176db40d4de0538e4bddaa4c7f8d2a",
    "GFDL-1.2-only": "c015dc0a33d4b0c9904c69fb6954d48550fa3a94f315fa7f95f494ff6b782e11",
    "GFDL-1.3-only": "c2d8b161b9235157a9ce82efc229c1d6c6b617124b59302604bfa3aa1ee9a038",
    "GPL-1.0-only": "a0737d07aa5d65d69960713cd377fb87a6d3084d9cfdc8771481ebd0e7c337c7",
    "GPL-2.0-only": "1c61d65693fe62587f462f12a4d05e4a37d1a95270434cf99d6e9dced934c7eb",
    "GPL-3.0-only": "a383c0044b0c66d859510ca40c77bdd96b5be88e92a1ced2a0f7e480c7a8bef4",
    "LGPL-2.0-only": "bbb8d829218fb3b51ec52e10d7e9a35b86fef35ae8bd4ef9005b174537d86f6f",
    "LGPL-2.1-only": "929b07b9115512566ed078c110dbc1b657437a0ab47619a11570c098f330ef86",
    "LGPL-3.0-only": "b8b008b2c618624815be51895bbca0c40ae0529d66951b18db868e0eaba1d42d",
    "MPL-1.1": "32633870dec944ec006d16ab06a5d948b0a2f8a97de9839d11296aaf8019d394",
    "MPL-2.0": "9279c220783888b164af817af4efc2aa0a7e8b2fc58d40d30f6d1f33245b7f5a",
}

# Digests of the texts up to "END OF TERMS AND CONDITIONS", as copies often omit the appendix.
TERMS_ONLY_DIGESTS = {
    "Apache-2.0": "27c2d8b8d11a32f49de51af9c2d262e21161e59373134aff946853a8f6e1a2b6",
    "GPL-1.0-only": "95f7761d94e790da56508d64dcc1a376df67fb70e49c64ed1ede68674a468a5b",
    "GPL-2.0-only": "86edc9899967c413116f11e91bb45293d4049a7343dcd98e9e6db0ddf67ab453",
    "GPL-3.0-only": "a8e5882887ffefd698c78ad9bdb92281f2ff83159d7649f8d7273ef46593b5d5",
    "LGPL-2.0-only": "f4f90242acd90671a071b58813bff0a0e86b7ab15073e03c76bc7c13083b6897",
    "LGPL-2.1-only": "f6ac9ca6d3de90b0d5787c9cf9f3f7e17ca97096c69539f2e4f521989e0a9c23",
}

# The prefix of each canonical text and the lengths of its variants above, to find embedded copies.
LICENCE_SIGNATURES = {
    "Apache-2.0": ("apache license version 2 0 january 2004 ", [9868, 8852]),
    "Artistic-1.0-Perl": ("the artistic license preamble the intent", [5767]),
    "CC0-1.0": ("creative commons legal code cc0 1 0 univ", [6683]),
    "GFDL-1.2-only": ("gnu free documentation license version 1", [19560]),
    "GFDL-1.3-only": ("gnu free documentation license version 1", [21979]),
    "GPL-1.0-only": ("gnu general public license version 1 feb", [11722, 9384]),
    "GPL-2.0-only": ("gnu general public license version 2 jun", [17013, 14391]),
    "GPL-3.0-only": ("gnu general public license version 3 29 ", [33308, 30902]),
    "LGPL-2.0-only": ("gnu library general public license versi", [24070, 22217]),
    "LGPL-2.1-only": ("gnu lesser general public license versio", [25155, 23303]),
    "LGPL-3.0-only": ("gnu lesser general public license versio", [7066]),
    "MPL-1.1": ("mozilla public license version 1 1 1 def", [22367]),
    "MPL-2.0": ("mozilla public license version 2 0 1 def", [14310]),
}
