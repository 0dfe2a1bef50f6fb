"""Built-in shop profiles. See :mod:`shelfsift.shops.profile` for how to add one."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from shelfsift.shops.cardshop import CARDSHOP
from shelfsift.shops.feedshop import FEEDSHOP
from shelfsift.shops.gridshop import GRIDSHOP, GRIDSHOP_WITH_DETAILS
from shelfsift.shops.hitshop import HITSHOP
from shelfsift.shops.mixshop import MIXSHOP
from shelfsift.shops.profile import Shop
from shelfsift.shops.tagshop import TAGSHOP

__all__ = [
    "CARDSHOP",
    "FEEDSHOP",
    "GRIDSHOP",
    "GRIDSHOP_WITH_DETAILS",
    "HITSHOP",
    "MIXSHOP",
    "SHOPS",
    "TAGSHOP",
    "Shop",
    "choose_shops",
]

SHOPS = (HITSHOP, FEEDSHOP, CARDSHOP, GRIDSHOP, MIXSHOP, TAGSHOP)


def choose_shops(
    retailers: Iterable[str] | None, shops: Sequence[Shop] = SHOPS
) -> list[Shop]:
    """Return the shops for ``retailers``, or all shops if None. Raise ValueError for an unknown retailer."""
    shops_by_retailer = {shop.retailer: shop for shop in shops}
    if len(shops_by_retailer) < len(shops):
        raise ValueError("Each retailer can have only one description")
    names = list(shops_by_retailer if retailers is None else dict.fromkeys(retailers))
    unknown_names = [name for name in names if name not in shops_by_retailer]
    if unknown_names or not names:
        raise ValueError(
            f"Unknown retailers {unknown_names}; choose one or more of {sorted(shops_by_retailer)}"
        )
    return [shops_by_retailer[name] for name in names]
