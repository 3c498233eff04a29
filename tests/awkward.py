"""Small edge-case datasets with ties, boundary values, hot keys and malformed records.

All data is synthetic, including the deliberately corrupted lines. Values are sampled from short
lists, so collisions that are rare in real data occur frequently.
"""

import json
import random
from datetime import date, timedelta

from tests.builders import action, profile, tax

_HOT_UID = "NoCookie"
_UIDS = [
    "",
    " pad ",
    "Ann",
    "ann",
    "é🙂",
    "￮",
    'q"\\',
    *(f"user{n}" for n in range(40)),
]
_LINE_BREAKING_UIDS = ["two\nlines", "a\x01b", "x\r\n*4\r\n$5\r\nsetex\r\n"]
_SIDS = ["", "shop", "shop", "shop", "Shop", "a/b=c", "店", "s" * 300]
_SITES = ["north", "North", "a/b 店"]
_IDS = ["1", "2", "3", "4", "5", "6", "9", "10", "25", "230001", "", "名"]
_PAGES = [
    "http://a.example/",
    "http://a.example/x",
    "http://a.example/xy",
    "HTTP://A.EXAMPLE/",
    "",
]
_TITLES = [
    "red shoes",
    "RED  shoes\tsale",
    " red shoes",
    "a b%20c",
    "É 鞋",
    "é 鞋",
    "shoes shoes",
    "",
]
_REFERRERS = [
    "",
    "no scheme",
    "http://A.example/in",
    "http://find.example/?q=red+shoes",
    "http://Find.example?x=1&q=red%20shoes&q=other#q=no",
    "http://find.example/#?q=red+shoes",
    "http://find.example/?Q=shoes&aq=shoes",
    "http://seek.example/?q=%C3%89+%e9%9e%8b",
    "http://seek.example/?q=%FF",
    "http://seek.example/?q=%EF%BF%BD",
    "http://seek.example/?q=100%",
    "http://seek.example/?q=a+b%2520c",
]
_FEATURES = [
    "",
    "ua=A\x00tz=1",
    "ua=B\x00ua=B\x00ua=C\x00=x\x00flag\x00k=a=b\x00empty=",
]
_EVENT_GAP_SECONDS = [0, 0, 1, 59, 60, 1800, 1801, 3600, 3601, 86399, 604800, 604801]
_TAG_TOKENS = [
    *_IDS,
    "007",
    " 62 ",
    "+3",
    "-3",
    "0",
    "2147483647",
    "2147483648",
    "1.0",
    "\t4",
    "٣",
]
_WEIGHTS = [
    "1",
    "1",
    "2.7",
    "-2.7",
    " 3 ",
    "1e2",
    ".5",
    "x",
    "NaN",
    "2147483648",
    "-2147483648.9",
]

_MALFORMED_ACTIONS = [
    "",
    "  ",
    "null",
    "[]",
    "7",
    '{"uid":"cut',
    '{"uid":"ann"} trailing',
    '{"uid":"ann"}{"uid":"ann"}',
    '{"uid":"ann"},1]',
    "{'uid':'ann'}",
    "{}",
    ' {"uid":5,"sid":null,"type":"4","isNew":true,"serverTime":1709251200.0,"others":[]} ',
    '{"uid":"ann","sid":"shop","serverTime":1709251200000,"url":"http://a.example/"}',
    '{"uid":"ann","sid":"shop","serverTime":"1709251200","type":99999999999999999999}',
    '{"version":"2","UID":"ann","others.title":1,"others":{"title":2.5,"deep":{"a":[]}}}',
    '{"version":"二","uid":7,"sid":"店","sessionid":"é","名":1,"others":{"title":"É 鞋","é":[]}}',
]
_EDGE_CASE_PROFILES = [
    "",
    "ann",
    "ann\x011",
    "ann\x011\x01{",
    'ann\x011\x01{"tax":{}}',
    f"ann\x011\x01{tax((1, '1', []))} trailing",
    'ann\x011\x01{"tax":[null]}',
    'ann\x011\x01{"tax":[{"w":1,"id":"1"}]}',
    'spaced\x01\x03\x01 { "tax" : [ {"advs":["\\u00e9"], "id":7, "w":"-2.5e1", "more":1} ] }\x01x',
    f"listed\x018\x0377\x01{tax()}",
    profile("nothing"),
    profile("ann", (10**12, "1", [])),
    profile("ann", (10**12 - 1, "1", [])),
    profile("ann", ("many", "1", [])),
    profile("ann", (True, "1", [])),
    profile("ann", (1, 1.5, [])),
    profile("ann", (1, "1", ["shop", 5])),
    profile("ann", (1, "1", [None])),
]


def generate_edge_case_datasets(seed: int = 7) -> dict[str, list]:
    """Generate rows for every dataset, in the format ``write_datasets`` expects."""
    rng = _RandomDataGenerator(seed)
    march_days = [f"2024-03-{day:02d}" for day in (1, 1, 2, 8, 10, 10, 11, 14, 15)]
    profile_days = [f"2024-02-{day}" for day in (14, 16, 22, 23, 24, 29)] + [
        "2024-03-01"
    ]
    snapshot_days = ["2024-03-03", "2024-03-10"]
    log_lines = [rng.action() for _ in range(900)] + _MALFORMED_ACTIONS
    return {
        "action_log": [
            (rng.choice(march_days), line)
            for line in log_lines + rng.sample(log_lines, 100)
        ],
        "private_rules": [
            "http://a.example/\t230009",
            "http://a.example/x\t230002\tnote",
            " http://a.example/\t230001\x00",
            "http://a.example/x\t",
            "http://a.\t25",
            "http://unseen.example/\t230003",
            "",
        ],
        "group_dict": [
            "red+shoes\t1\t2\t1",
            "red shoes\t25\t\t10",
            "\x02shoes\t3\t",
            "a+b%20c\t4",
            "É+鞋\t名\t007",
            "100%\t5",
            "�\t6",
            "+\t9",
            "lonely",
            "",
        ],
        "tag_lists": [
            (rng.uid(None, *_LINE_BREAKING_UIDS), rng.tag_list()) for _ in range(150)
        ],
        "whole_profiles": [rng.profile() for _ in range(40)] + _EDGE_CASE_PROFILES,
        "daily_profiles": [
            (rng.choice(profile_days), line)
            for line in [rng.profile() for _ in range(120)] + _EDGE_CASE_PROFILES
        ],
        "app_tags_incr": [
            (rng.device(), rng.app_tags(), rng.choice(march_days)) for _ in range(200)
        ],
        "app_tags_whole": [
            (
                rng.device(),
                rng.app_tags(),
                rng.updtime(),
                rng.credit(),
                rng.choice(snapshot_days),
            )
            for _ in range(400)
        ],
        "pc_tags_incr": [
            (rng.browser(), rng.pc_tags(), rng.choice(march_days)) for _ in range(200)
        ],
        "pc_tags_whole": [
            (rng.browser(), rng.pc_tags(), rng.updtime(), rng.choice(snapshot_days))
            for _ in range(400)
        ]
        + [(uid, "1", date(2024, 3, 9), "2024-03-10") for uid in _LINE_BREAKING_UIDS],
        "serving_sites": [
            (
                rng.choice(_SITES),
                rng.choice(["app", "pc", "pc", "tv"]),
                rng.randrange(11),
                None,
            )
            for _ in range(80)
        ],
        "store_dump": [rng.dumped_key() for _ in range(1500)],
    }


class _RandomDataGenerator(random.Random):
    def some(self, values: list, max_count: int) -> list:
        return self.choices(values, k=self.randint(0, max_count))

    def uid(self, *extra_uids):
        return _HOT_UID if self.random() < 1 / 3 else self.choice([*_UIDS, *extra_uids])

    def action(self) -> str:
        line = action(
            uid=self.uid(*_LINE_BREAKING_UIDS),
            sid=self.choice(_SIDS),
            second=self.choice(_EVENT_GAP_SECONDS) + self.choice(_EVENT_GAP_SECONDS),
            type=self.choices([1, 2, 3, 4, 9], [30, 30, 25, 14, 1])[0],
            url=self.choice(_PAGES) + self.choice(["", "?a=1#b", "#b?a"]),
            ip=self.choice(["", "office", "office", f"home{self.randint(1, 60)}"]),
            is_new=int(self.random() < 0.1),
            title=self.choice(_TITLES),
            ref=self.choice(_REFERRERS),
            bfs=self.choice(_FEATURES),
        )
        return json.dumps(json.loads(line), ensure_ascii=self.random() < 0.5)

    def profile(self) -> str:
        weights = [1, 1, 2, 0, -3, 2.9, "4", 5_000_000_000]
        ids = self.some(_IDS, 5)
        return profile(
            self.uid(), *[(self.choice(weights), id, self.some(_SIDS, 2)) for id in ids]
        )

    def tag_list(self) -> str | None:
        items = [
            "\x03".join(
                [self.choice(_IDS), self.choice(_SIDS), weight, "more"][
                    : self.randint(1, 5)
                ]
            )
            for weight in self.some([*_WEIGHTS, ""], 5)
        ]
        return self.choices(["\x02".join(items), None], [9, 1])[0]

    def device(self) -> str | None:
        edge_case_ids = [
            None,
            "",
            "short",
            "é" * 32,
            "🙂" * 16,
            "A" * 32,
            "a" * 32,
            "a" * 33,
        ]
        regular_ids = [f"{number:032x}" for number in range(1, 50)]
        return (
            "0" * 32
            if self.random() < 1 / 3
            else self.choice(edge_case_ids + regular_ids)
        )

    def browser(self) -> str | None:
        return self.uid(None, *_LINE_BREAKING_UIDS)

    def app_tags(self) -> list | None:
        return self.choices(
            [self.some([*_TAG_TOKENS, None, "1,2"], 3), [None], None], [18, 1, 1]
        )[0]

    def pc_tags(self) -> str | None:
        return self.choices([",".join(self.some(_TAG_TOKENS, 4)), None], [19, 1])[0]

    def updtime(self) -> date | None:
        age_days = self.choice([None, -40, -1, 0, 1, 7, 24, 25, 29, 30, 31, 36, 37])
        return (
            None if age_days is None else date(2024, 3, 10) - timedelta(days=age_days)
        )

    def dumped_key(self) -> tuple:
        ttl_days = self.choice([1, 24, 25, 26, 29])
        return (
            self.choice([*_SITES, "unlisted", None]),
            self.choice([*range(10), None]),
            self.browser(),
            self.choice([None, "", "1", "1,1", "1,", "2,1"]),
            self.choice([None, -1, -(2**63), ttl_days * 86_400, ttl_days * 86_400 - 1]),
        )

    def credit(self) -> int | None:
        return self.choice([None, 0, 40, 49, 50, 97, 98, 100])
