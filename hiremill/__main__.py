import sys

from hiremill.cli import main

sys.exit(main())
