import sys

from optledger.cli import main

sys.exit(main())
