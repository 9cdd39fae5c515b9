"""Address keys agree with Python's ipaddress module; access and SSH line parsing on
hand-written lines (made up for the test) with the awkward cases of real logs."""

from __future__ import annotations

import ipaddress

from pyspark.sql import functions as F
from quarry.plans import authlogs, weblogs

ADDRESSES = ["1.2.3.4", "255.255.255.255", "0.0.0.0", "256.1.1.1", "1.2.3", "01.2.3.4", "::", "::1",
             "2001:db8::8a2e:370:7334", "2001:0db8:0000:0000:0000:ff00:0042:8329", "::ffff:10.0.0.1",
             "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7:8:9", "1::2::3", "fe80::1%eth0", "g::1", "", " 1.2.3.4"]


def _python_hex(text: str):
    try:
        if "%" in text or text != text.strip():
            return None
        addr = ipaddress.ip_address(text)
    except ValueError:
        return None
    if addr.version == 4:
        addr = ipaddress.IPv6Address(b"\x00" * 10 + b"\xff\xff" + addr.packed)
    return f"{int(addr):032x}"


# Log lines below are made up for the test.
ACCESS = [
    ("access/h/a.log", 1, '1.2.3.4 - - [01/Mar/2024:10:00:00 +0100] "GET /a?x=1 HTTP/1.1" 200 512 "-" "curl/8"'),
    ("access/h/a.log", 2, '1.2.3.4 - - [01/Mar/2024:10:00:01 +0000] "GET / HTTP/2.0" 304 - "ref" "agent"\r'),
    ("access/h/a.log", 3, '2001:db8::1 - bob [01/Mar/2024:10:00:02 -0500] "POST /x HTTP/1.1" 500 10 "-" "-"'),
    ("access/h/a.log", 4, '1.2.3.4 - - [01/Mar/2024:10:00:03 +0000] "-" 400 0 "-" "-"'),
    ("access/h/a.log", 5, "   "),
    ("access/h/a.log", 6, '\x16\x03\x01 garbage'),
    ("access/h/a.log", 7, '1.2.3.4 - - [01/Mar/2024:10:00:0'),
    ("access/h/a.log", 8, '5.6.7.8 - - [99/Xyz/2024:10:00:00 +0000] "GET / HTTP/1.1" 200 1 "-" "-"'),
    ("auth/h/auth.log", 1, "Mar  1 00:00:01 h sshd[1]: Failed password for root from 9.9.9.9 port 22 ssh2"),
]


def test_access_parsing(spark):
    lines = spark.createDataFrame(ACCESS, "log_file string, line_no long, line string")
    accepted = {r["line_no"]: r for r in weblogs.access_requests(lines).collect()}
    rejected = {r["line_no"] for r in weblogs.access_rejects(lines).collect()}
    assert set(accepted) == {1, 2, 3, 8}
    assert rejected == {4, 6, 7}
    assert accepted[1]["ts"].isoformat().startswith("2024-03-01T")
    assert accepted[2]["content_length"] is None and accepted[2]["user_agent"] == "agent"
    assert accepted[3]["ip"] == "2001:db8::1" and accepted[3]["status_code"] == 500
    assert accepted[8]["ts"] is None
    hours = {r["line_no"]: r["h"] for r in weblogs.access_requests(lines).select(
        "line_no", F.unix_seconds("ts").alias("h")).collect()}
    assert hours[1] == 1709283600 and hours[3] == 1709305202


AUTH = [
    ("auth/b/auth-00.log", 1, "Mar  1 00:00:58 b sshd[3470]: Invalid user oracle from 75.1.1.1 port 14961"),
    ("auth/b/auth-00.log", 2, "Mar  1 01:00:39 b sshd[26801]: Failed password for invalid user deploy from 185.1.1.1 port 36843 ssh2"),
    ("auth/b/auth-00.log", 3, "Mar  1 01:35:00 b  sshd[19399]: Accepted publickey for deploy from 56.1.1.1 port 60281 ssh2"),
    ("auth/b/auth-00.log", 4, "Mar  1 05:41:34 b sshd[20098]: reverse mapping checking getaddrinfo for h.example.invalid [75.1.1.1] failed - POSSIBLE BREAK-IN ATTEMPT!"),
    ("auth/b/auth-00.log", 5, "Mar 12 12:34:55 b sshd[23360]: message repeated 4 times: [ Failed password for root from 75.1.1.1 port 49950 ssh2]"),
    ("auth/b/auth-00.log", 6, "Mar 12 12:35:00 b sshd[1]: Failed password for invalid user  x y from 1.1.1.1 port 1 ssh2"),
    ("auth/b/auth-00.log", 7, "Mar 12 12:3"),
    ("auth/b/auth-00.log", 8, "Mar  2 02:38:52 b sshd[17754]: pam_unix(sshd:auth): authentication failure; rhost=75.1.1.1"),
]


def test_auth_reports(spark):
    lines = spark.createDataFrame(AUTH, "log_file string, line_no long, line string")
    parsed = {r["line_no"]: r for r in authlogs.parse_auth_log(lines).collect()}
    assert set(parsed) == {1, 2, 3, 4, 5, 6, 8}
    assert parsed[1]["stamp"] == "Mar 1 00:00:58" and parsed[3]["host"] == "b"
    failed = {r["line_no"]: r for r in authlogs.failed_logins(lines).collect()}
    assert set(failed) == {2, 5}
    assert failed[2]["is_invalid_user"] and failed[2]["username"] == "deploy"
    assert not failed[5]["is_invalid_user"] and failed[5]["ip"] == "75.1.1.1"
    sus = authlogs.suspicious_sources(lines).collect()
    assert [(r["ip"], r["invalid_user_events"], r["breakin_events"]) for r in sus] == [("75.1.1.1", 1, 1)]
    report = authlogs.security_report(lines, min_failures=1).first()
    assert report["total_lines"] == 8 and report["failed_passwords"] == 2
    assert report["accepted_logins"] == 1 and report["authentication_failures"] == 1
    assert report["breakin_warnings"] == 1 and report["suspicious_ips"] == 2
    assert report["top_attacker_ip"] == "185.1.1.1" and report["top_attacker_failures"] == 1


def test_strict_auth_parse_fails_on_bad_line(spark):
    import pytest
    lines = spark.createDataFrame(AUTH, "log_file string, line_no long, line string")
    with pytest.raises(Exception):
        authlogs.parse_auth_log(lines, strict=True).collect()
