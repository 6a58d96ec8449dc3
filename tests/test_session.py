import subprocess
import sys
from pathlib import Path

WORKER_PROBE_SCRIPT = """
import os
from starsift.session import get_session

tasks = get_session().sparkContext.parallelize([0], 1)
print(*tasks.map(lambda _: os.environ.get("PYTHON_UNIX_DOMAIN_ENABLED")).collect())
"""


def test_new_session_uses_unix_domain_sockets_for_python_workers():
    # The socket type is fixed at JVM startup, so the check must run in a separate process.
    command = [sys.executable, "-c", WORKER_PROBE_SCRIPT]
    repo_root = Path(__file__).parents[1]
    output = subprocess.check_output(command, cwd=repo_root, text=True, timeout=300)
    assert output.split()[-1].lower() == "true"
