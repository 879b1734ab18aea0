import sys

from waxledger.cli import main

sys.exit(main())
