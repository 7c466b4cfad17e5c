"""Generate a small market dataset covering edge cases and data quality problems.

All VINs, dealers, user agents and the deliberately malformed HTML are synthetic.
Every key is skewed, with one hot value in about a third of the rows. Optional columns are often
null, feeds contain duplicate rows, and all tables are unsorted.
"""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path
from urllib.parse import urlencode

import pyarrow.parquet as pq

from lotwatch.queries.defaults import SITE_ROOT
from lotwatch.sources import tables
from tests.rows import arrow, june

TABLES = (
    tables.LISTINGS,
    tables.PRICE_HISTORY,
    tables.OBSERVATIONS,
    tables.VERIFICATIONS,
    tables.TARGETS,
    tables.RESULT_PAGES,
    tables.DETAIL_PAGES,
    tables.CARDS,
    tables.FETCH_LOG,
    tables.JOB_EVENTS,
)

VINS = ["STANDIN", "v1", "É1", "\U0001f697", "Ａ", *(f"V{n}" for n in range(150))]
LISTING_IDS = ["hot", "", " ad1", "AD1", *(f"ad{n}" for n in range(220))]
DEALERS = ["Big Lot", "big lot", "Big  Lot", "", "Æsir & Sons", "Corner Cars", None]
TITLES = [
    "2025 Toyota RAV4 XLE",
    "2025 TOYOTA rav4 xse",
    "2024 Honda CR-V Sport-L",
    "2024 Honda CR-V",
    "2026 Kia Sportage EX at 2024 prices",
    "Ford Escape PHEV SE",
    "2025 Ford Escape ST-Line Select",
    "2025 \N{KELVIN SIGN}ia Sportage LX",
    "2025 Norvane Élan",
    "2025 " + "very " * 400 + "Subaru",
    "*",
    "",
    None,
]
PRICES = [30_000, 29_000, 29_500, 31_000, 32_500, 27_000, 0, 1, 300_000, None]
MSRPS = [
    32_000,
    31_000,
    31_500,
    32_500,
    33_000,
    34_000,
    35_000,
    36_000,
    37_000,
    0,
    None,
    None,
]
PRICE_TEXTS = [
    *(
        "$30,100",
        "$ 29,000\xa0",
        "$0",
        "$-5",
        "$+7",
        "31,450",
        "$31,450.50",
        "$389/mo",
        "$",
    ),
    *("Not Priced", "$99,999,999,999,999,999,999", "$٣٤", "$1 000", "", None),
]
MSRP_TEXTS = [
    "MSRP $31,600",
    "$30,000 MSRP",
    "MSRP: $30,000",
    "msrp $5",
    "$350 price drop",
    None,
]
LOCATIONS = [
    *(
        "A (B) (1,204 mi.)",
        "44 mi. away",
        "A (0 mi.)",
        "A (12.5 mi.)",
        "(\xa07\xa0mi.)",
        "12",
    ),
    *(
        "A (-3 mi.)",
        "A (9 MI.)",
        "A (99999999999999999999 mi.)",
        "Delivery only",
        "",
        None,
    ),
]
SCOPES = ["local", "national", "national", "Local"]
AGENTS = [
    "Fern/1",
    " Fern/1\xa0",
    "fern/1",
    "Zéphra/2",
    " ",
    None,
    *(f"Ox/{n}" for n in range(60)),
]

CARD_STYLES = (
    """<div class="vehicle-card" data-listing-id="{id}"><div class="vehicle-card-main">
    <a class="image-gallery-link" href="/v/{id}?a=1&amp;b=2"><img class="vehicle-image" src="i.jpg">
    </a><h2 class="title"> {title} </h2><span class="primary-price">{price}</span></div>
    <span class="secondary-price">{msrp}</span><div class="dealer-name"><strong>A &amp; B</strong>
    </div><div class="miles-from">{location}</div></div>""",
    """<DIV data-x='a>b' DATA-LISTING-ID='{id}' CLASS='wide vehicle-card'><strong>no</strong>
    <!-- <span class="primary-price">$1</span> --><p>note<h2 class='title big'><b>{title}</b></h2>
    <A CLASS=image-gallery-link HREF='/v/{id}?a=1&b=2'>Photos</A><UL><LI>x<LI>y</UL>
    <SPAN CLASS=primary-price>{price}</SPAN><span class=primary-price>$2</span></DIV>""",
    """<div class="vehicle-card" data-listing-id="{id}"><a class="image-gallery-link"></a></b>
    <h2 class="Title">wrong case</h2></div><span class="primary-price">$3</span>""",
    """<script>'<div class="vehicle-card" data-listing-id="{id}">'</script>
    <section class="vehicle-card" data-listing-id="{id}"></section>""",
)
DETAIL_STYLES = (
    """<span class="primary-price">{price}</span><dl><dt>VIN</dt><dd>early</dd><dt> vin </dt><i></i>
    <dd> {vin} </dd><dt>Mileage</dt><dd>{miles}</dd></dl><dl><dt>MILEAGE</dt></dl>
    <div class="price-history-summary"><strong>History</strong><div class="listed-time">
    <strong>{days}</strong></div></div>""",
    """<dt>VIN</dt><dd>{vin}</dd><span class="primary-price">{price}</span>
    <spark-notification class="unlisted-notification" data-open></spark-notification>
    <div class="listed-time"><strong>5</strong></div>""",
    """<span class="primary-price">{price}</span><dl><dt>VIN</dt><dd>{vin}</dd></dl>
    <SPARK-NOTIFICATION OPEN=false class="warn unlisted-notification">""",
    "<dl><dt>VIN</dt><dd>{vin}</dd></dl><dl><dt>VIN</dt></dl><dd>not a sibling</dd>",
    " ",
)


class _MarketDataGenerator(random.Random):
    def pick(self, values: list):
        """Return the first value with probability 1/3 to simulate skew, else a uniform choice."""
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def day(self, min_day: int, max_day: int, null_rate: float = 0):
        return (
            None if self.random() < null_rate else june(self.randint(min_day, max_day))
        )

    def table(
        self, num_rows: int, make_row, key: str = "seq", repeats: bool = False
    ) -> list[dict]:
        rows = [
            {key: row_id, **make_row()}
            for row_id in self.sample(range(-50, 9999), num_rows)
        ]
        rows += [self.pick(rows) for _ in range(num_rows // 3 if repeats else 0)]
        return self.sample(rows, len(rows))

    def detail_url(self) -> str:
        return f"{SITE_ROOT}/v/{self.pick(LISTING_IDS)}?a=1&b=2"

    def ad(self) -> dict:
        distance = self.choice([None, 0, 40, 1204])
        return dict(
            title=self.pick(TITLES),
            price=self.pick(PRICES),
            msrp=self.pick(MSRPS),
            mileage=self.choice([None, 0, 12, -1]),
            dealer=self.pick(DEALERS),
            location=self.choice(LOCATIONS),
            distance=distance,
            shipping_cost=distance * 0.75 if distance else None,
            search_scope=self.choice([*SCOPES, None]),
            url=self.choice([None, *(self.detail_url() for _ in range(5))]),
            days_on_market=self.choice([None, 0, 3, 40]),
            date_added=self.day(-30, 1, 0.5),
        )

    def listing(self, vin: str) -> dict:
        return dict(
            self.ad(),
            vin=vin,
            listing_id=self.pick([*LISTING_IDS, None]),
            first_seen=self.choice([june(7), self.day(-25, 7, 0.2), self.day(-3, 7)]),
            last_seen=self.choice([self.day(5, 8), self.day(-20, 9, 0.2)]),
            status=self.choice(["active", "active", "active", "inactive", "Active"]),
        )

    def observation(self) -> dict:
        vin = self.pick([*VINS, "", None])
        # Most VINs use two adjacent listing IDs, so shared IDs link them transitively.
        candidate_ids = (
            LISTING_IDS[VINS.index(vin) :][:2] if vin in VINS[1:] else LISTING_IDS[160:]
        )
        return dict(
            self.ad(),
            vin=vin,
            listing_id=self.choice(candidate_ids),
            obs_date=self.day(3, 12),
        )

    def target(self) -> dict:
        return dict(
            make=self.choice(["kia", "a*b~c", "élan 4+2"]),
            model=self.choice(["m", " m&=%"]),
            zip="00417",
            radius=self.choice([50, 300]),
            pages=self.choice([-1, 0, 1, 2, 3]),
            page_size=20,
        )

    def result_page(self) -> dict:
        target = self.target()
        scope = self.choice(["local", "national"])
        query = {
            "makes[]": target["make"],
            "models[]": target["model"],
            "stock_type": "new",
        }
        query |= dict(zip="00417", page=self.randint(1, 3), page_size=20)
        query["maximum_distance"] = target["radius"] if scope == "local" else "all"
        html = "".join(
            self.pick(CARD_STYLES).format(
                id=self.pick(LISTING_IDS),
                title=self.pick(TITLES) or "",
                price=self.pick(PRICE_TEXTS) or "",
                msrp=self.pick(MSRP_TEXTS) or "",
                location=self.choice(LOCATIONS) or "",
            )
            for _ in range(self.randint(0, 9))
        )
        if self.random() < 0.2:
            html = html[: html.rfind("</span>")]
        url = f"{SITE_ROOT}/search/?{urlencode(query)}"
        return dict(url=url, search_scope=scope, obs_date=self.day(8, 10), html=html)

    def detail_page(self) -> dict:
        html = self.pick(DETAIL_STYLES).format(
            vin=self.pick([*VINS, ""]),
            price=self.pick(PRICE_TEXTS) or "",
            miles=self.choice(["1,204 mi.", "0 mi.", "-5 mi.", "n/a"]),
            days=self.choice(
                ["14", " 0", "-3", "700000", "800000", "-4000000", "9" * 18, "1,000"]
            ),
        )
        return dict(url=self.detail_url(), obs_date=self.day(8, 10), html=html)

    def card(self) -> dict:
        listing_id = self.pick(LISTING_IDS)
        return dict(
            self.ad(),
            listing_id=listing_id,
            search_scope=self.choice(SCOPES),
            obs_date=self.day(6, 9),
            href=self.choice([None, "/v/shared", f"/v/{listing_id}?a=1&b=2"]),
            price_text=self.pick(PRICE_TEXTS),
            msrp_text=self.pick(MSRP_TEXTS),
        )

    def attempt(self) -> dict:
        page = self.result_page() if self.random() < 0.2 else self.detail_page()
        return dict(
            page,
            html=self.choice([*[page["html"]] * 5, None, "", "\xa0\n"]),
            agent=self.pick(AGENTS),
            method=self.choice(["requests"] * 5 + ["selenium", "other"]),
            status_code=self.choice([200] * 5 + [403, None]),
        )

    def job_event(self) -> dict:
        return dict(
            run_id=self.pick([1, 2, 3]),
            job_type=self.pick(["save", "load", "Load"]),
            kind=self.choice(["start"] * 5 + ["complete"] * 5 + ["pause"]),
            ts=datetime(2025, 6, 8, tzinfo=UTC)
            + timedelta(seconds=self.randint(0, 200) * 1.3),
        )

    def price(self) -> dict:
        return dict(
            vin=self.pick(VINS), date=self.day(-6, 8), price=self.pick(PRICES[:-1])
        )

    def check(self) -> dict:
        outcome = self.choice(["listed"] * 4 + ["unlisted", "fetch_failed", "Listed"])
        price = self.choice(PRICES)
        return dict(
            vin=self.pick(VINS), obs_date=self.day(2, 12), outcome=outcome, price=price
        )


def generate_market_data(seed: int) -> dict[str, list[dict]]:
    generator = _MarketDataGenerator(seed)
    idle_run_event = dict(generator.job_event(), seq=-99, run_id=9, kind="pause")
    return {
        "listings": [generator.listing(vin) for vin in ["", *VINS[1:120]]],
        "price_history": generator.table(700, generator.price, key="id"),
        "observations": generator.table(500, generator.observation, repeats=True),
        "verifications": generator.table(400, generator.check, repeats=True),
        "targets": [generator.target() for _ in range(20)],
        "result_pages": generator.table(90, generator.result_page),
        "detail_pages": generator.table(900, generator.detail_page),
        "cards": generator.table(300, generator.card, repeats=True),
        "fetch_log": generator.table(900, generator.attempt),
        "job_events": [idle_run_event, *generator.table(600, generator.job_event)],
    }


def write(data_dir: Path, market: dict[str, list[dict]]) -> str:
    """Write each table to ``data_dir`` as Parquet; tables missing from ``market`` are empty."""
    for table in TABLES:
        pq.write_table(
            arrow(table, market.get(table.name, [])), data_dir / f"{table.name}.parquet"
        )
    return str(data_dir)
