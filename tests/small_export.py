"""A ten-event CSV export with hand-computed expected results."""

from tests.samples import HEADER, time_text

_EVENTS = [
    (0, "view", "electronics.phone", "samsung"),
    (1, "view", "computers.parts.gpu", "msi"),
    (1, "cart", "electronics.phone", "samsung"),
    (2, "purchase", "electronics.phone", "samsung"),
    (3, "view", "", "samsung"),
    (6, "view", "computers", "apple"),
    (7, "cart", "computers.parts.gpu", "msi"),
    (8, "view", "audio.headset", ""),
    (9, "purchase", "audio.headset", "acme"),
    (10, "wishlist", "audio.headset", "sony"),
]
LINES = [HEADER] + [
    f"{time_text(second)},{event_type},101,2000000000000000001,{category_code},{brand},9.50,1500000000000000001,s1"
    for second, event_type, category_code, brand in _EVENTS
]
REPORT = [("samsung", 2, 1, 1), ("apple", 1, 0, 0), ("msi", 1, 1, 0), ("acme", 0, 0, 1)]
TYPE_TOTALS = {"view": 5, "cart": 2, "purchase": 2, "wishlist": 1}
