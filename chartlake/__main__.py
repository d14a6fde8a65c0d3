from chartlake.cli import main

raise SystemExit(main())
