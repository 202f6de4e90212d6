import sys

from aidmart.cli import main

sys.exit(main())
