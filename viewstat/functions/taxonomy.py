"""The content taxonomy of the viewing log.

The five content categories are both values (of ``Type``/``category``) and
column names of the profile.  They are NFC-normalised UTF-8 strings.
"""

from __future__ import annotations

import unicodedata

# The five content categories, in profile column order.
CATEGORIES: tuple[str, ...] = (
    "Truyền Hình",
    "Phim Truyện",
    "Giải Trí",
    "Thiếu Nhi",
    "Thể Thao",
)
CATEGORIES = tuple(unicodedata.normalize("NFC", c) for c in CATEGORIES)
TRUYEN_HINH, PHIM_TRUYEN, GIAI_TRI, THIEU_NHI, THE_THAO = CATEGORIES

# Label for events whose app maps to none of the five categories, and for
# profiles in which no category is positive.
ERROR_LABEL = "Error"

# App codes of each category (exact, case-sensitive).  Used when no app
# catalog table is supplied; the catalog table agrees with it.
CATEGORY_CODES: dict[str, tuple[str, ...]] = {
    TRUYEN_HINH: ("CHANNEL", "DSHD", "KPLUS", "KPlus"),
    PHIM_TRUYEN: ("VOD", "FIMS_RES", "BHD_RES", "VOD_RES", "FIMS", "BHD", "DANET"),
    GIAI_TRI: ("RELAX",),
    THIEU_NHI: ("CHILD",),
    THE_THAO: ("SPORT",),
}

# Most_Watched: the category with the largest total; ties go to the category
# that comes first in this order (the profile column order).
MOST_WATCHED_ORDER: tuple[str, ...] = CATEGORIES

# Customer_Taste: the first category in this order whose total is above 0.
TASTE_ORDER: tuple[str, ...] = (GIAI_TRI, THIEU_NHI, THE_THAO, TRUYEN_HINH, PHIM_TRUYEN)

# ASCII column names used by the stored profile table (database sink).
PLAIN_NAMES: dict[str, str] = {
    TRUYEN_HINH: "truyen_hinh",
    PHIM_TRUYEN: "phim_truyen",
    GIAI_TRI: "giai_tri",
    THIEU_NHI: "thieu_nhi",
    THE_THAO: "the_thao",
}
