import sys

from marksdue.cli import main

sys.exit(main())
