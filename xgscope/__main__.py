import sys

from xgscope.cli import main

sys.exit(main())
