import sys

from acuity.cli import main

sys.exit(main())
