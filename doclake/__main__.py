import sys

from doclake.cli import main

sys.exit(main())
