import sys

from paylens.cli import main

sys.exit(main())
